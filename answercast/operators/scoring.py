"""Scoring features: model inputs for feed questions, computed from user state rather than the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import (
    FEATURES,
    FEED_IDS,
    QUESTION_FEATURES,
    LABEL,
    MISSING_VALUE,
    PRIOR_VALUES,
    require_columns,
)
from answercast.functions.arrays import array_sum
from answercast.functions.formulas import (
    average_features,
    average_and_trend_features,
    fill_missing,
    questions_per_day,
)
from answercast.operators.feed import AlignedFeed
from answercast.operators.items import with_item_features
from answercast.operators.state import (
    LIST_COLUMNS,
    STATE_COLUMNS,
    attach_state_as_of_group,
)
from answercast.operators.trees import TreeModel
from answercast.settings import DEFAULT_SETTINGS, Settings

_RECENT_SUM_COLUMNS = {
    name: f"recent_sum_{name}" for name in (LABEL, "question_accuracy", *PRIOR_VALUES)
}


def with_recent_sums(states: DataFrame) -> DataFrame:
    """Add the sum of each recent-history array. The features need only these sums, not the arrays.

    For `PRIOR_VALUES`, the oldest element is excluded because the current event's value replaces it,
    even when the array is not full.
    """
    history_arrays = {name: _recent_history_col(name) for name in _RECENT_SUM_COLUMNS}
    history_arrays |= {
        name: F.slice(_recent_history_col(name), 2, F.size(_recent_history_col(name)))
        for name in PRIOR_VALUES
    }
    return states.withColumns(
        {
            _RECENT_SUM_COLUMNS[name]: array_sum(values)
            for name, values in history_arrays.items()
        }
    )


def add_features_from_state(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the fifteen user features to events already joined with user state.

    The state must include either the recent-history arrays or their sums from `with_recent_sums`.
    """
    has_recent_sums = set(_RECENT_SUM_COLUMNS.values()) <= set(events.columns)
    required_columns = (
        name for name in STATE_COLUMNS if not (has_recent_sums and name in LIST_COLUMNS)
    )
    require_columns(
        events,
        [*required_columns, "timestamp_ms", *PRIOR_VALUES],
        "the table of events with state",
    )
    events = events if has_recent_sums else with_recent_sums(events)
    window = settings.recent_window
    answered = F.col("answered")
    timestamp = F.coalesce("timestamp_ms", F.lit(0))
    recent_correct = F.col(_RECENT_SUM_COLUMNS[LABEL])
    total_score = F.col("correct") - F.col("correct_baseline") + answered
    recent_score = (
        recent_correct
        - F.col(_RECENT_SUM_COLUMNS["question_accuracy"])
        + F.least(answered, F.lit(window))
    )
    features = {
        "timestamp_ms": timestamp,
        "frequency_of_use": questions_per_day(answered, timestamp),
        **average_and_trend_features(
            "accuracy", F.col("correct"), recent_correct, answered, window
        ),
        **average_and_trend_features(
            "avg_score", total_score, recent_score, answered, window
        ),
    }
    for name in PRIOR_VALUES:
        value = F.col(name).cast("double")
        recent_sum = F.col(_RECENT_SUM_COLUMNS[name])
        features[name] = fill_missing(value)
        features |= average_features(
            f"avg_{name}",
            F.col(f"cum_{name}") + value,
            recent_sum + value,
            answered,
            window,
        )
    return events.withColumns(features).drop(*_RECENT_SUM_COLUMNS.values())


def rated_answers(feed: AlignedFeed, items: DataFrame) -> DataFrame:
    """Join `question_accuracy` onto the feed's labelled questions for use in state updates."""
    return with_item_features(feed.labelled, items, "question_accuracy")


def join_questions_with_state(
    feed: AlignedFeed,
    saved_state: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join each feed question with its user's state as of the arrival of its group."""
    return attach_state_as_of_group(
        feed.questions.drop("label_group_num"),
        rated_answers(feed, items),
        saved_state,
        settings,
    )


def build_scoring_features(
    feed: AlignedFeed,
    saved_state: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each feed question with its point-in-time state and 25 model inputs, free of label leakage."""
    return add_model_inputs(
        join_questions_with_state(feed, saved_state, items, settings), items, settings
    )


def add_model_inputs(
    questions: DataFrame, items: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add all 25 model inputs to questions already joined with user state."""
    return with_item_features(
        add_features_from_state(questions, settings), items
    ).fillna(MISSING_VALUE, list(QUESTION_FEATURES))


def build_wide_predictions(questions: DataFrame, model: TreeModel) -> DataFrame:
    """Return each question's model inputs and user state, followed by its predicted probability."""
    output_state_columns = ("correct", "correct_baseline", *LIST_COLUMNS)
    return questions.select(
        *FEED_IDS,
        "content_id",
        *FEATURES,
        *output_state_columns,
        model.probability().alias(LABEL),
    )


def _recent_history_col(name: str) -> Column:
    return F.col(f"recent_history_{name}")
