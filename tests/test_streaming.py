"""Tests that streaming jobs match their batch equivalents regardless of micro-batching or restarts."""

import math
import os
import shutil
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from answercast.plans import ingest_sql, items_sql, state_sql
from answercast.sources.inputs import Inputs
from answercast.sources.outputs import Outputs
from answercast.sources.stored import TableStore
from answercast.streaming import log, user_state
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def deliver(spark, odd_data, tmp_path):
    """Provide a function that writes rows to the inbox and returns a new job with only on-disk state."""
    inbox = Outputs(spark, tmp_path / "inbox")
    batch_ids = iter(range(100))

    def publish_batch(job_type, df):
        inbox.publish(f"delivery-{next(batch_ids)}", df.coalesce(1).write.parquet)
        return job_type(spark, odd_data, inbox.folder, tmp_path / "output")

    return publish_batch


@pytest.fixture
def inputs(spark, odd_data):
    return Inputs(spark, odd_data)


def run_in_micro_batches(deliver, job_type, df, *conditions):
    for condition in conditions:
        job = deliver(job_type, df.filter(condition))
        job.catch_up()
    return job


@contextmanager
def crashing_before_spark_records(stage):
    """Crash after the stage next applies changes but before Spark commits, so the batch replays on restart."""
    original_apply_once = TableStore.apply_once

    def apply_and_crash(store, label, build):
        changes = {}
        original_apply_once(store, label, lambda: changes.update(build()) or changes)
        if changes and label.startswith(stage):
            raise InterruptedError

    with mock.patch.object(TableStore, "apply_once", apply_and_crash), pytest.raises(
        StreamingQueryException
    ):
        yield


def test_ingest_keeps_latest_line_with_out_of_order_input(deliver, inputs, odd_data):
    batch_filters = (f"line_id % 3 = {remainder}" for remainder in range(3))
    job = run_in_micro_batches(
        deliver, log.IngestStream, inputs.uploads(), *batch_filters
    )
    assert_same_rows(job.result(), run_sql(ingest_sql.DEDUPLICATED_LINES, odd_data))
    quarantine_df = job.run.tables.read("quarantine")
    assert_same_rows(
        quarantine_df.drop("reason"), run_sql(ingest_sql.REJECTED_LINES, odd_data)
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (log.ItemFeatureStream, items_sql.ITEM_FEATURE_TABLE),
        (log.LogStateStream, state_sql.LOG_STATE),
    ],
    ids=["question features", "user state"],
)
def test_log_streams_handle_out_of_order_rows(deliver, inputs, odd_data, job_type, sql):
    job = run_in_micro_batches(
        deliver, job_type, inputs.log(), F.hash("row_id") < 0, F.hash("row_id") >= 0
    )
    assert_same_rows(job.result(), run_sql(sql, odd_data))


def test_stream_restart_raises_if_checkpoint_is_missing(deliver, inputs):
    job = deliver(log.IngestStream, inputs.uploads())
    job.catch_up()
    shutil.move(job.checkpoint("inbox"), job.checkpoint("mislaid"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up()
