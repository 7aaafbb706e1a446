"""Tests for aligning delayed labels with their questions. The malformed label lists are synthetic."""

import pytest

from answercast.columns import LABEL
from answercast.operators.feed import align_labels
from answercast.operators.scoring import join_questions_with_state
from answercast.operators.skew import SEGMENT_ROWS_OPTION
from answercast.sources import schemas
from tests.tables import make_feed_df, collect_sorted_rows, session_options, table

QUESTION, LECTURE = 0, 1


def test_group_state_uses_only_labels_from_earlier_groups(spark):
    events = [
        (0, 0, 1, QUESTION, "[]"),
        (1, 0, 2, LECTURE, None),
        (2, 0, 1, QUESTION, None),
        (3, 2, 1, QUESTION, "[1, -1, 0]"),
        (4, 2, 2, QUESTION, None),
        (5, 3, 2, QUESTION, "[1, 0]"),
    ]
    items_df = table(spark, "content_id bigint, question_accuracy double", [(1, 0.5)])
    joined_df = join_questions_with_state(
        align_labels(make_feed_df(spark, events)),
        table(spark, schemas.USER_STATE_SCHEMA, []),
        items_df,
    )
    assert collect_sorted_rows(
        joined_df, "row_id", LABEL, "answered", "correct", f"recent_history_{LABEL}"
    ) == [
        (0, 1, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 1, 2, 1, [1, 0]),
        (4, 0, 0, 0, []),
        (5, None, 1, 0, [0]),
    ]


def test_assigns_validation_status_to_each_label_list(spark):
    cases = [
        (" [ 1,-1 ] ", "ok"),
        ("[0, 12345678901234567890]", "ok"),
        (None, "missing"),
        ("[1, -1", "malformed"),
        ("[None, -1]", "malformed"),
        ("[]", "empty"),
        ("[1]", "wrong_length"),
        ("[-1, 1]", "bad_label"),
        ("[4294967297, -1]", "bad_label"),
    ]
    events = []
    for group_num, raw_labels in enumerate(
        ["[1, 1]", *(raw_labels for raw_labels, _ in cases)]
    ):
        events += [
            (2 * group_num, group_num, 1, QUESTION, raw_labels),
            (2 * group_num + 1, group_num, 1, LECTURE, "[1, -1]"),
        ]
    feed = align_labels(make_feed_df(spark, events))
    expected_statuses = [*(status for _, status in cases), "pending"]
    assert collect_sorted_rows(feed.groups, "group_num", "status") == list(
        enumerate(expected_statuses)
    )
    assert collect_sorted_rows(feed.problems, "group_num") == list(zip(range(2, 9)))
    assert collect_sorted_rows(feed.labelled, "row_id", LABEL, "label_group_num") == [
        (0, 1, 1),
        (2, 0, 2),
    ]


@pytest.mark.parametrize("is_spoilt", [False, True])
def test_align_labels_with_group_spanning_multiple_segments(spark, is_spoilt):
    labels = [-1 if row_id % 7 == 0 else row_id % 3 % 2 for row_id in range(25_000)]
    events = [
        (row_id, 1, row_id % 10, LECTURE if label < 0 else QUESTION, None)
        for row_id, label in enumerate(labels)
    ]
    events.append(
        (10**6, 2, 1, QUESTION, str([*labels[:-1], 5] if is_spoilt else labels))
    )
    with session_options(spark, {SEGMENT_ROWS_OPTION: 4000}):
        actual = collect_sorted_rows(
            align_labels(make_feed_df(spark, events)).labelled, "row_id", LABEL
        )
    assert actual == (
        []
        if is_spoilt
        else [(row_id, label) for row_id, label in enumerate(labels) if label >= 0]
    )
