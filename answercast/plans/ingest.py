"""Jobs that ingest raw files into typed tables and audit their data quality."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import EXPLAINED, LABEL_LIST
from answercast.functions.text import parse_integer_list
from answercast.operators import uploads, users
from answercast.operators.upserts import QUARANTINE, merge_uploads, open_log_table
from answercast.plans.run import RunContext
from answercast.sources.inputs import DataLocation, Inputs


def ingest_log(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Load the typed log from a clean CSV export, matching columns by position."""
    return Inputs(spark, data).log()


def ingest_catalogue(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Load the typed question catalogue from CSV, matching columns by name."""
    return Inputs(spark, data).catalogue()


def ingest_scoring_events(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Load the feed, casting the explanation flag to double and parsing label lists into arrays (null if malformed)."""
    typed_columns = {
        EXPLAINED: F.col(EXPLAINED).cast("double"),
        LABEL_LIST: parse_integer_list(F.col(LABEL_LIST)),
    }
    return Inputs(spark, data).feed().withColumns(typed_columns)


def ingest_log_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write valid lines from uploaded files to `log` and invalid lines to `quarantine`, then return the log."""
    run = RunContext(spark, data, output)
    get_parsed_lines = cache(
        lambda: uploads.parse_and_materialize(run.inputs.uploads())
    )
    run.outputs.table(QUARANTINE, lambda: uploads.rejected(get_parsed_lines()))
    return run.outputs.table(
        "log", lambda: uploads.get_valid_events(get_parsed_lines())
    )


def log_file_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the valid, rejected and duplicate lines in each uploaded file."""
    return uploads.audit_files(
        uploads.parse_and_materialize(Inputs(spark, data).uploads())
    )


def merge_log_uploads(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert uploaded files into the stored log, keeping only the latest version of each event.

    The first run on an `output` folder creates the log table. Later runs rewrite only the affected buckets.
    """
    run = RunContext(spark, data, output)
    log_table = open_log_table(run.tables, run.inputs.log)
    merge_uploads(log_table, run.inputs.uploads())
    return log_table.read().drop("line_id")


def log_order_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report whether each user's log events are contiguous, in timestamp order and free of duplicates."""
    return users.audit_arrival_order(Inputs(spark, data).log())
