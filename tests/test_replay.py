"""Tests for building a replay feed from the event log."""

from answercast.columns import LABEL, LABEL_LIST
from answercast.operators import replay
from answercast.operators.skew import SEGMENT_ROWS_OPTION
from answercast.sources import schemas
from tests.tables import collect_sorted_rows, session_options, table


def test_labels_propagate_across_group_ranges_without_materializing_events(
    spark, monkeypatch
):
    original_materialize = replay.materialize
    materialized_columns = set()
    monkeypatch.setattr(
        replay,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or original_materialize(df),
    )
    events = (
        {"row_id": row_id, "user_id": row_id, LABEL: row_id % 2}
        for row_id in [*range(3000), *[7] * 2000, 8]
    )
    log_df = table(
        spark,
        schemas.LOG_SCHEMA,
        [
            tuple(event.get(name, 0) for name in schemas.LOG_SCHEMA.names)
            for event in events
        ],
    )
    with session_options(spark, {SEGMENT_ROWS_OPTION: 500}):
        feed_rows = collect_sorted_rows(
            replay.replay_feed(log_df, 1), "row_id", "group_num", LABEL_LIST
        )
    assert feed_rows == [
        (row_id, row_id, f"[{1 - row_id % 2}]" if row_id else "[]")
        for row_id in range(3000)
    ]
    assert "content_id" not in materialized_columns
