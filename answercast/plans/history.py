"""Jobs that compute point-in-time user history features for every answer in the log."""

from pyspark.sql import DataFrame, SparkSession

from answercast.columns import LABEL, LOG_ORDER, PRIOR_VALUES
from answercast.operators import history
from answercast.plans.run import RunContext
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.inputs import DataLocation, Inputs

_KEY_COLUMNS = ("user_id", "answered", "row_id")


def training_features(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the training matrix: the 25 model features and the label for every answer."""
    return RunContext(spark, data, settings=settings).training_matrix


def accuracy_history(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the user's cumulative and rolling accuracy before each answer, and the trend between them."""
    answers = Inputs(spark, data).answers().select("user_id", *LOG_ORDER, LABEL)
    features = history.add_user_history_features(answers, [history.accuracy], settings)
    return features.select(
        *_KEY_COLUMNS, "cum_accuracy", "recent_accuracy", "trend_accuracy"
    )


def prior_question_history(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the user's cumulative and rolling mean elapsed time and explanation view rate at each answer."""
    answers = Inputs(spark, data).answers().select("user_id", *LOG_ORDER, *PRIOR_VALUES)
    features = history.add_user_history_features(
        answers, [history.prior_values], settings
    )
    return features.select(
        *_KEY_COLUMNS,
        *(
            prefix + name
            for name in PRIOR_VALUES
            for prefix in ("", "cum_avg_", "recent_avg_")
        )
    )


def score_history(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the user's cumulative and rolling mean difficulty-adjusted score before each answer, and its trend."""
    run = RunContext(spark, data, settings=settings)
    answers = run.rated_answers.select(
        "user_id", *LOG_ORDER, LABEL, "question_accuracy"
    )
    features = history.add_user_history_features(answers, [history.score], settings)
    return features.select(
        *_KEY_COLUMNS, "cum_avg_score", "recent_avg_score", "trend_avg_score"
    )


def usage_frequency(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the user's average number of questions per day as of each answer."""
    answers = Inputs(spark, data).answers().select("user_id", *LOG_ORDER)
    return history.add_user_history_features(answers, [history.frequency]).select(
        *_KEY_COLUMNS, "timestamp_ms", "frequency_of_use"
    )


def bundle_safe_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy history excluding labels from each answer's own bundle, which are unavailable at scoring time."""
    return history.compute_bundle_safe_accuracy(Inputs(spark, data).answers(), settings)
