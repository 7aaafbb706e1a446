"""Training features computed for each answer from the user's earlier answers.

Features are grouped into families. Any number of families can be computed with a single shuffle of the answers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import (
    FEATURES,
    QUESTION_FEATURES,
    LABEL,
    LOG_ORDER,
    MISSING_VALUE,
    PRIOR_VALUES,
)
from answercast.functions.formulas import (
    adjusted_score,
    average_features,
    average_and_trend_features,
    fill_missing,
    questions_per_day,
)
from answercast.operators.items import with_item_features
from answercast.operators.timeline import Timeline
from answercast.settings import DEFAULT_SETTINGS, Settings

FeatureFamily = Callable[[Timeline, int], dict[str, Column]]


def accuracy(timeline: Timeline, window: int) -> dict[str, Column]:
    """Build features from the fraction of earlier answers that were correct."""
    label = F.col(LABEL)
    correct = timeline.sum_before(label)
    recent_correct = timeline.recent_sum(label, window)
    return average_and_trend_features(
        "accuracy", correct, recent_correct, timeline.history_length, window
    )


def prior_values(timeline: Timeline, window: int) -> dict[str, Column]:
    """Build features for the mean response time and the explanation view rate.

    These values describe the previous bundle, so the sums include the current row. The rolling
    sum is the cumulative sum minus its value `window` answers earlier. A row with a null value has
    no cumulative sum, so nothing is subtracted when the window starts at such a row. The saved
    models were trained with this definition.
    """
    features = {}
    for name in PRIOR_VALUES:
        value = F.col(name)
        cumulative_sum = timeline.sum_before(value)
        has_start = timeline.lag(value, window).isNotNull()
        recent_sum = F.when(
            has_start, timeline.recent_sum(value, window - 1)
        ).otherwise(cumulative_sum)
        features[name] = fill_missing(value)
        features |= average_features(
            f"avg_{name}",
            cumulative_sum + value,
            recent_sum + value,
            timeline.index,
            window,
        )
    return features


def score(timeline: Timeline, window: int) -> dict[str, Column]:
    """Build features for the mean difficulty-adjusted score. Requires the `question_accuracy` column.

    The cumulative sum is treated as 0 on the row after an unknown question. This applies at both
    ends of the rolling window. The saved models were trained with this definition.
    """
    value = adjusted_score()
    cumulative_sum = timeline.sum_before(value)
    window_sum = timeline.recent_sum(value, window)
    has_end = timeline.lag(value, 1).isNotNull()
    has_start = timeline.lag(value, window + 1).isNotNull()
    sum_at_end = F.when(has_end, cumulative_sum).otherwise(0.0)
    sum_at_start = F.when(has_start, cumulative_sum - window_sum).otherwise(0.0)
    # Prefer the window sum, since subtracting two cumulative sums loses precision on long histories.
    recent_sum = F.when(has_end & has_start, window_sum).otherwise(
        sum_at_end - sum_at_start
    )
    return average_and_trend_features(
        "avg_score", sum_at_end, recent_sum, timeline.index, window
    )


def frequency(timeline: Timeline, _window: int) -> dict[str, Column]:
    """Return the average number of questions answered per day so far."""
    return {
        "frequency_of_use": questions_per_day(timeline.index, F.col("timestamp_ms"))
    }


def recency_features(timeline: Timeline, _window: int) -> dict[str, Column]:
    """Return each answer's reverse position in the user's history. Used to filter rows, not as a model input."""
    return {"reverse_obs_num": timeline.countdown}


MODEL_FEATURE_FAMILIES = (accuracy, prior_values, score, frequency)


def add_user_history_features(
    answers: DataFrame,
    families: Sequence[FeatureFamily],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add `answered`, the number of the user's earlier answers, and the features of `families`."""
    timeline = Timeline(answers, ["user_id"], LOG_ORDER)
    columns = {"answered": timeline.index}
    for family in families:
        columns |= family(timeline, settings.recent_window)
    return timeline.with_columns(columns)


def build_training_features(
    answers: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_families: Sequence[FeatureFamily] = (),
) -> DataFrame:
    """Return the 25 model inputs and the label for each answer, followed by the columns of `extra_families`.

    `question_accuracy` is the only question feature included in the shuffle; the rest are joined afterwards.
    """
    enriched_answers = with_item_features(answers, items, "question_accuracy")
    history = add_user_history_features(
        enriched_answers, [*MODEL_FEATURE_FAMILIES, *extra_families], settings
    )
    extra_columns = [
        name
        for name in history.columns
        if name not in (*enriched_answers.columns, *FEATURES)
    ]
    feature_matrix = with_item_features(
        history.drop("question_accuracy"), items
    ).fillna(MISSING_VALUE, list(QUESTION_FEATURES))
    return feature_matrix.select("user_id", "row_id", *FEATURES, LABEL, *extra_columns)


def compute_bundle_safe_accuracy(
    answers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy features using only answers with an earlier timestamp, as scoring does.

    Each answer is exploded into a question event and a label event. Label events sort after all
    question events with the same timestamp, which prevents label leakage within a bundle.
    """
    is_label_event = F.col("revealed")
    events = answers.select(
        "user_id", *LOG_ORDER, LABEL, F.explode(F.lit([False, True])).alias("revealed")
    )
    timeline = Timeline(
        events,
        ["user_id"],
        ["timestamp_ms", "revealed", "row_id"],
        history=is_label_event,
    )
    answered = timeline.history_length
    features = accuracy(timeline, settings.recent_window)
    event_features = timeline.with_columns(
        {"answer_num": timeline.index - answered + 1, "answered": answered, **features}
    )
    return event_features.filter(~is_label_event).select(
        "user_id", "answer_num", "row_id", "answered", *features
    )
