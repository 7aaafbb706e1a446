"""Feature profiling: distribution statistics and checks for skew between training and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import FEATURES, LABEL, LOG_ORDER, MISSING_VALUE, USER_FEATURES
from answercast.operators import history, metrics
from answercast.operators.scoring import add_features_from_state
from answercast.operators.state import state_before
from answercast.operators.timeline import Timeline
from answercast.settings import DEFAULT_SETTINGS, Settings


def replace_sentinel_with_null(feature_matrix: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel with null in every feature column."""
    return feature_matrix.withColumns(
        {name: F.nullif(F.col(name), F.lit(MISSING_VALUE)) for name in FEATURES}
    )


def describe_features(feature_matrix: DataFrame) -> DataFrame:
    """Return each feature's missing count, and the min, mean, max and standard deviation of its non-missing values."""
    value = F.nullif(F.col("value"), F.lit(MISSING_VALUE))
    aggregations = {
        "missing_rows": F.count("*") - F.count(value),
        "min_value": F.min(value),
        "mean_value": F.avg(value),
        "max_value": F.max(value),
        "std_value": F.stddev_pop(value),
    }
    return _aggregate_per_feature(
        feature_matrix, {name: F.col(name) for name in FEATURES}, aggregations
    ).fillna(0, ["missing_rows"])


def compute_training_scoring_skew(
    answers: DataFrame, tolerance: float, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how often and how much each user feature differs between training and scoring on the same history.

    `answers` must include `question_accuracy`. The comparison uses the actual training and scoring code paths.
    """

    def build_training_and_state_columns(
        timeline: Timeline, window: int
    ) -> dict[str, Column]:
        training_features = {
            "answered": timeline.index,
            "timestamp_ms": F.col("timestamp_ms"),
        }
        for family in history.MODEL_FEATURE_FAMILIES:
            training_features |= family(timeline, window)
        return {
            f"trained_{name}": value for name, value in training_features.items()
        } | state_before(timeline, window)

    combined_features = add_features_from_state(
        history.add_user_history_features(
            answers, [build_training_and_state_columns], settings
        ),
        settings,
    )
    abs_differences = {
        name: F.abs(F.col(name) - F.col(f"trained_{name}")) for name in USER_FEATURES
    }
    difference = F.when(F.col("value") > tolerance, F.col("value"))
    aggregations = {
        "differing_rows": F.count(difference),
        "max_difference": F.max(difference),
    }
    return _aggregate_per_feature(
        combined_features, abs_differences, aggregations
    ).fillna(0)


def sweep_recent_windows(answers: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Compute the AUC of recent accuracy as the only predictor for each window size, excluding each user's first answer."""
    timeline = Timeline(
        answers.select("user_id", *LOG_ORDER, LABEL), ["user_id"], LOG_ORDER
    )
    accuracies = {
        f"last_{size}": F.try_divide(correct, F.least(timeline.index, F.lit(size)))
        for size, correct in zip(
            window_sizes, timeline.recent_sums(F.col(LABEL), window_sizes), strict=True
        )
    }
    answers_with_history = timeline.with_columns(
        {"answered": timeline.index, **accuracies}
    ).filter(F.col("answered") > 0)
    scores = metrics.stack_scores(
        answers_with_history,
        "window_size",
        {size: F.col(f"last_{size}") for size in window_sizes},
    )
    auc_by_window = metrics.evaluate(scores, ["window_size"]).select(
        "window_size", "row_count", "auc"
    )
    return metrics.for_every(auc_by_window, ["window_size"], zip(window_sizes))


def _aggregate_per_feature(
    df: DataFrame, features: Mapping[str, Column], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return one row per feature with `row_count` and `aggregations` over its `value`, in a single pass.

    Grouping by position is several times faster than grouping by name or running one very wide aggregation.
    """
    feature_arrays = df.select(F.array(*features.values()).alias("values"))
    unpivoted = feature_arrays.select(F.posexplode("values").alias("position", "value"))
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    stats = unpivoted.groupBy("position").agg(
        F.count("*").alias("row_count"), *agg_exprs
    )
    named_stats = stats.select(
        F.lit(list(features))[F.col("position")].alias("feature_name"),
        "row_count",
        *aggregations,
    )
    return metrics.for_every(named_stats, ["feature_name"], zip(features))
