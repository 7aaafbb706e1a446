"""Jobs that evaluate the saved models against the feed's delayed labels."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import LABEL, MISSING_VALUE, PROBABILITY
from answercast.functions.formulas import log_loss
from answercast.operators import curves, items, metrics, sketches, trees
from answercast.operators.skew import skew_safe_join
from answercast.plans.run import RunContext
from answercast.settings import DEFAULT_SETTINGS, PRIMARY_PARAMS, Settings
from answercast.sources.csv_files import read_by_position
from answercast.sources.inputs import DataLocation
from answercast.sources.schemas import EVALUATION_SCHEMA
from answercast.sources.scratch import materialize

_UNCATALOGUED_PART = -1


def eval_curve(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute log-loss and AUC on the feed for each saved model and iteration. Writes `evaluation.csv`."""
    run = RunContext(spark, data, output, settings)
    return read_by_position(
        spark,
        run.outputs.csv("evaluation", lambda: _build_feed_eval_curve(run)),
        EVALUATION_SCHEMA,
    )


def early_stopping_round(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    patience: int = PRIMARY_PARAMS.patience,
) -> DataFrame:
    """Find each saved model's early stopping iteration for log-loss and AUC, using the feed as the validation set."""
    return curves.stopping_points(
        _build_feed_eval_curve(RunContext(spark, data, settings=settings)),
        ["logloss", "auc"],
        patience,
    )


def saved_model_importance(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute each saved model's feature importance by split count and gain. Writes `<model>_importance.csv`."""
    run = RunContext(spark, data, output)
    importance = materialize(trees.compute_feature_importance(run.inputs.model_nodes()))
    for (name,) in importance.select("model").distinct().collect():
        run.outputs.csv(
            f"{quote(name, safe='')}_importance",
            partial(importance.where, F.col("model") == name),
        )
    return importance


def backtest_predictors(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare both saved models with the question accuracy and part accuracy baselines."""
    run = RunContext(spark, data, settings=settings)
    predictors = {name: model.probability() for name, model in run.both_models.items()}
    for baseline in "question_accuracy", "part_accuracy":
        predictors[baseline] = F.when(F.col(baseline) == MISSING_VALUE, 0.5).otherwise(
            F.col(baseline)
        )
    predictor_metrics = metrics.evaluate(
        metrics.stack_scores(run.labelled_cases, "predictor", predictors), ["predictor"]
    )
    return metrics.for_every(predictor_metrics, ["predictor"], zip(predictors)).select(
        "predictor", "row_count", "logloss", "auc"
    )


def backtest_by_segment(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the primary model by test part and user history length (new, short or long)."""
    run = RunContext(spark, data, settings=settings)
    parts = items.fill_catalogue_defaults(run.inputs.catalogue()).select(
        "content_id", "part_num"
    )
    answered = F.col("answered")
    history_segment = (
        F.when(answered == 0, "new")
        .when(answered <= settings.recent_window, "short")
        .otherwise("long")
    )
    predictions = skew_safe_join(run.labelled_cases, parts, "content_id").select(
        F.coalesce("part_num", F.lit(_UNCATALOGUED_PART)).alias("part_num"),
        history_segment.alias("history"),
        run.primary_model.probability().alias(PROBABILITY),
        LABEL,
    )
    return metrics.evaluate(predictions, ["part_num", "history"])


def calibration_table(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    bins: int = 20,
) -> DataFrame:
    """Compare the primary model's predicted probability with the observed accuracy in each bin."""
    run = RunContext(spark, data, settings=settings)
    return metrics.calibration(
        run.labelled_cases.withColumn(PROBABILITY, run.primary_model.probability()),
        bins,
    )


def approx_model_auc(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    error: float = 0.0008,
) -> DataFrame:
    """Evaluate both saved models on the full log: exact log-loss, and AUC within `error` without sorting the scores."""
    run = RunContext(spark, data, settings=settings)
    models = run.both_models
    probabilities = (model.probability().alias(name) for name, model in models.items())
    predictions = materialize(run.training_matrix.select(LABEL, *probabilities))
    exact_metrics = (
        predictions.unpivot(LABEL, list(models), "model", PROBABILITY)
        .groupBy("model")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL).alias("correct"),
            F.avg(log_loss(F.col(PROBABILITY), F.col(LABEL))).alias("logloss"),
        )
    )
    auc_estimates = sketches.approx_auc(predictions, list(models), error).select(
        F.col("name").alias("model"), "auc"
    )
    return metrics.for_every(
        exact_metrics.join(auc_estimates, "model"), ["model"], zip(models)
    )


def _build_feed_eval_curve(run: RunContext) -> DataFrame:
    return curves.evaluation_curve(
        run.labelled_cases, trees.load_models(run.model_nodes()).values(), "feed"
    )
