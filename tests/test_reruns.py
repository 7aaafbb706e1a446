"""Tests that jobs updating stored tables are idempotent and that reruns never return stale results."""

import shutil
from dataclasses import replace

import pytest
from answercast.plans import (
    feed,
    ingest,
    ingest_sql,
    items,
    items_sql,
)
from answercast.sources.inputs import Inputs, InputPaths
from answercast.sources.stored import TableStore
from tests.compare import assert_same_rows, run_sql
from tests.tables import stopping_before_move


def test_incremental_item_feature_refresh_does_not_require_log(
    spark, odd_data, tmp_path
):
    batch_filters = {"early": "group_num < 2000", "late": "group_num >= 2000"}
    for name, condition in batch_filters.items():
        Inputs(spark, odd_data).feed().filter(condition).write.parquet(
            str(tmp_path / name)
        )
    items.refresh_item_features(
        spark, InputPaths(odd_data, feed=str(tmp_path / "early")), tmp_path / "output"
    )
    refreshed_df = items.refresh_item_features(
        spark, InputPaths(feed=str(tmp_path / "late")), tmp_path / "output"
    )
    assert_same_rows(refreshed_df, run_sql(items_sql.REFRESHED_ITEM_FEATURES, odd_data))


def test_merge_is_idempotent_after_interruption_between_table_writes(
    spark, odd_data, tmp_path
):
    with stopping_before_move("parts/quarantine"), pytest.raises(InterruptedError):
        ingest.merge_log_uploads(spark, odd_data, tmp_path)
    for _ in range(2):
        assert_same_rows(
            ingest.merge_log_uploads(spark, odd_data, tmp_path),
            run_sql(ingest_sql.MERGED_LOG, odd_data),
        )
    quarantine_df = TableStore(spark, tmp_path / "tables").read("quarantine")
    assert_same_rows(
        quarantine_df.drop("reason"), run_sql(ingest_sql.REJECTED_LINES, odd_data)
    )


def test_late_arriving_group_is_reported_once(spark, odd_data, tmp_path):
    events_df = Inputs(spark, odd_data).feed()
    output_dir = tmp_path / "output"
    for batch_id, condition in enumerate(
        ["group_num < 2000 AND group_num != 504", "group_num < 2000", "true"]
    ):
        events_df.filter(condition).write.parquet(
            feed_path := str(tmp_path / f"feed-{batch_id}")
        )
        feed.append_feedback_to_log(
            spark, InputPaths(odd_data, feed=feed_path), output_dir
        )
    rejected_df = TableStore(spark, output_dir / "tables").read("rejected_events")
    assert_same_rows(
        rejected_df.select(*events_df.columns), events_df.filter("group_num = 504")
    )
