"""Tests for question and user features against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from answercast.columns import (
    ELAPSED,
    EXPLAINED,
    LABEL,
    LOG_ORDER,
    USER_FEATURES,
    MissingColumnsError,
)
from answercast.functions.formulas import MS_PER_DAY
from answercast.operators import history, items, state
from answercast.operators.scoring import add_features_from_state
from answercast.settings import Settings
from tests.compare import assert_same_rows
from tests.tables import collect_sorted_rows, table

SETTINGS = Settings(recent_window=2, prior_correct=1, prior_wrong=1)

# row_id, user_id, days, question accuracy, label, elapsed time
ANSWERS = [
    (0, 1, 0, 0.75, 1, None),
    (1, 1, 1, 0.25, 0, 10.0),
    (3, 1, 2, 0.5, 1, 20.0),
    (4, 1, 4, 0.25, 1, 30.0),
    (5, 1, 5, 0.75, 0, 40.0),
    (6, 2, 0, 0.75, 1, None),
    (7, 2, 1, 0.25, 1, 10.0),
    (8, 2, 2, None, 1, None),
    (9, 2, 4, 0.5, 0, 30.0),
    (10, 2, 5, 0.75, 1, 40.0),
    (11, 2, 6, 0.25, 0, 50.0),
    (12, 3, 0, 0.5, 1, 8.0),
    (13, 3, 1, 0.75, 0, 10.0),
]
FEATURE_COLUMNS = (
    "answered",
    "cum_accuracy",
    "recent_accuracy",
    "trend_accuracy",
    "cum_avg_score",
    "recent_avg_score",
    "trend_avg_score",
    f"cum_avg_{ELAPSED}",
    f"recent_avg_{ELAPSED}",
    "frequency_of_use",
)
EXPECTED_TRAINING_FEATURES = {
    0: (0, -99, -99, -99, -99, -99, -99, -99, -99, -99),
    1: (1, 1, 1, -99, 1.25, 1.25, -99, 10, 10, 2),
    3: (2, 0.5, 0.5, -99, 1, 1, -99, 15, 15, 1.5),
    4: (3, 2 / 3, 0.5, -1 / 6, 7 / 6, 1.125, -1 / 24, 20, 25, 1),
    5: (4, 0.75, 1, 0.25, 1.3125, 1.625, 0.3125, 25, 35, 1),
    6: (0, -99, -99, -99, -99, -99, -99, -99, -99, -99),
    7: (1, 1, 1, -99, 1.25, 1.25, -99, 10, 10, 2),
    8: (2, 1, 1, -99, 1.5, 1.5, -99, -99, -99, 1.5),
    9: (3, 1, 1, 0, 0, -0.625, -0.625, 40 / 3, 15, 1),
    10: (4, 0.75, 0.5, -0.25, 0.875, 0.25, -0.625, 20, 40, 1),
    11: (5, 0.8, 0.5, -0.3, 0.95, 2.375, 1.425, 26, 45, 1),
    12: (0, -99, -99, -99, -99, -99, -99, -99, -99, -99),
    13: (1, 1, 1, -99, 1.5, 1.5, -99, 18, 18, 2),
}
# Scoring features differ from training after an unknown question or a null, and until the recent window is full.
EXPECTED_SCORING_FEATURES = EXPECTED_TRAINING_FEATURES | {
    9: (3, 1, 1, 0, 5 / 3, -99, -99, 40 / 3, 15, 1),
    10: (4, 0.75, 0.5, -0.25, 1.375, -99, -99, 20, 35, 1),
    11: (5, 0.8, 0.5, -0.3, 1.35, 0.875, -0.475, 26, 45, 1),
    13: (1, 1, 1, -99, 1.5, 1.5, -99, 18, 10, 2),
}


@pytest.fixture
def answers(spark):
    schema = f"row_id bigint, user_id bigint, days bigint, question_accuracy double, {LABEL} int, {ELAPSED} double"
    derived_columns = {
        "timestamp_ms": F.col("days") * MS_PER_DAY,
        EXPLAINED: F.lit(1.0),
    }
    return table(spark, schema, ANSWERS).withColumns(derived_columns)


def assert_features(df, expected):
    assert collect_sorted_rows(df, "row_id", *FEATURE_COLUMNS) == [
        pytest.approx((row_id, *values)) for row_id, values in expected.items()
    ]


def test_question_features(spark):
    questions = [(1, 1, "0 7"), (2, 1, "7"), (3, 2, None), (4, 2, "9")]
    questions_df = table(spark, "content_id int, part_num int, tags string", questions)
    outcomes = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (3, 1),
        (3, 0),
        (404, 1),
    ]
    counts_df = items.question_counts(
        table(spark, f"content_id int, {LABEL} int", outcomes), questions_df
    )
    accuracy_columns = (
        f"{level}_accuracy"
        for level in ("question", "part", "min_tag", "avg_tag", "max_tag")
    )
    assert collect_sorted_rows(
        items.item_features(counts_df, SETTINGS),
        "content_id",
        *accuracy_columns,
        "tag_count",
    ) == [
        (1, 0.75, 0.5, 0.5, 0.625, 0.75, 2),
        (2, 0.25, 0.5, 0.5, 0.5, 0.5, 1),
        (3, 2 / 3, 2 / 3, 0.75, 0.75, 0.75, 1),
        (4, 0.5, 2 / 3, 0.5, 0.5, 0.5, 1),
    ]


def test_training_features(answers):
    assert_features(
        history.add_user_history_features(
            answers, history.MODEL_FEATURE_FAMILIES, SETTINGS
        ),
        EXPECTED_TRAINING_FEATURES,
    )


def test_scoring_features(answers):
    with_state_df = history.add_user_history_features(
        answers, [state.state_before], SETTINGS
    )
    assert_features(
        add_features_from_state(with_state_df, SETTINGS), EXPECTED_SCORING_FEATURES
    )


def test_label_affects_only_later_rows_of_same_user(answers):
    flipped_df = answers.withColumn(
        LABEL, F.when(F.col("row_id") == 3, 0).otherwise(F.col(LABEL))
    )
    before, after = (
        collect_sorted_rows(
            history.add_user_history_features(
                df, history.MODEL_FEATURE_FAMILIES, SETTINGS
            ),
            "row_id",
            *USER_FEATURES,
        )
        for df in (answers, flipped_df)
    )
    assert [old[0] for old, new in zip(before, after, strict=True) if old != new] == [
        4,
        5,
    ]


def test_build_state_aggregates_user_history(answers):
    actual = collect_sorted_rows(
        state.build_state(answers.filter("row_id <= 8"), LOG_ORDER, SETTINGS)
    )
    assert actual == [
        (1, 5, 3, [1, 0], 2.5, [0.25, 0.75], 100.0, [30.0, 40.0], 5.0, [1.0, 1.0]),
        (2, 3, 3, [1, 1], 1.0, [0.25, None], 10.0, [10.0, 0.0], 3.0, [1.0, 1.0]),
    ]


@pytest.mark.parametrize("cut", [0, 1, 5, 9, 99])
def test_incremental_state_merge_matches_full_rebuild(answers, cut):
    is_before_cutoff = F.col("row_id") < cut
    partial_states = (
        state.build_state(answers.filter(condition), LOG_ORDER, SETTINGS)
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    assert_same_rows(
        state.merge_state(*partial_states, SETTINGS),
        state.build_state(answers, LOG_ORDER, SETTINGS),
    )


def test_combining_interleaved_summaries_matches_full_rebuild(answers):
    is_odd = F.col("row_id") % 2 == 1
    summaries = (
        state.summarise_answers(
            answers.filter(condition), ["user_id"], LOG_ORDER, SETTINGS
        )
        for condition in (is_odd, ~is_odd)
    )
    combined_df = state.summary_to_state(state.combine_summaries(*summaries, SETTINGS))
    assert_same_rows(combined_df, state.build_state(answers, LOG_ORDER, SETTINGS))


def test_missing_columns_error_lists_column_names(answers):
    with pytest.raises(MissingColumnsError, match=f"question_accuracy, {ELAPSED}"):
        state.build_state(answers.drop("question_accuracy", ELAPSED), LOG_ORDER)
    with pytest.raises(
        MissingColumnsError,
        match="answered, correct, recent_history_answered_correctly",
    ):
        add_features_from_state(answers)


@pytest.mark.parametrize(
    "wrong",
    [
        {"recent_window": 0},
        {"prior_wrong": 0},
        {"validation_share": 2},
        {"train_cap": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
