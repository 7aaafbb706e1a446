"""Parse uploaded log files, which may contain malformed lines and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import ELAPSED, EXPLAINED, LABEL
from answercast.functions.formulas import is_question
from answercast.functions.text import (
    is_null_string,
    parse_duration,
    parse_flag,
    parse_integer,
)
from answercast.sources.schemas import LOG_SCHEMA
from answercast.sources.scratch import materialize

GOOD = "good"
HEADER = "header"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"

_OPTIONAL_FIELD_PARSERS = {ELAPSED: parse_duration, EXPLAINED: parse_flag}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ten log columns by position and add each line's validation status as `verdict`."""
    # Limit the split to one extra field, so concatenated lines cost no more than others.
    fields = F.split(
        F.regexp_replace("line_text", r"\r\z", ""), ",", len(LOG_SCHEMA) + 1
    )
    parsed_columns: dict[str, Column] = {}
    is_valid = ~is_question() | F.col(LABEL).isin(0, 1)
    for position, field in enumerate(LOG_SCHEMA):
        text = F.trim(F.get("_fields", position))
        if parse := _OPTIONAL_FIELD_PARSERS.get(field.name):
            parsed_columns[field.name] = parse(text)
            is_valid &= F.isnotnull(field.name) | is_null_string(text)
        else:
            parsed_columns[field.name] = parse_integer(
                text, field.dataType.simpleString()
            )
            is_valid &= F.isnotnull(field.name)
    status = (
        F.when(F.col("line_no") <= 1, HEADER)
        .when(F.size("_fields") != len(LOG_SCHEMA), WRONG_FIELD_COUNT)
        .when(is_valid, GOOD)
        .otherwise(BAD_VALUE)
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumns(parsed_columns)
        .withColumn("verdict", status)
        .drop("_fields")
    )


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Materialize the result of `parse_lines` for reuse, setting `line_text` to null on valid lines."""
    return materialize(
        parse_lines(lines).withColumn(
            "line_text", F.when(F.col("verdict") != GOOD, F.col("line_text"))
        )
    )


def get_valid_events(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed events from valid lines, with their `line_id`."""
    return parsed_lines.filter(F.col("verdict") == GOOD).select(
        "line_id", *LOG_SCHEMA.names
    )


def rejected(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection reason."""
    invalid_lines = parsed_lines.filter(
        F.col("verdict").isin(WRONG_FIELD_COUNT, BAD_VALUE)
    )
    return invalid_lines.select(
        "line_id", "file_name", "line_no", "line_text", F.col("verdict").alias("reason")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the latest row per `row_id`, ordered by `line_id`. A null `line_id` counts as oldest."""
    value_columns = [
        name for name in events.columns if name not in ("row_id", "line_id")
    ]
    latest_versions = events.groupBy("row_id").agg(
        F.max(F.struct("line_id", *value_columns)).alias("version")
    )
    return latest_versions.select("row_id", "version.*").select(*events.columns)


def audit_files(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's valid lines, rejected lines by reason, and duplicate events."""
    status = F.col("verdict")
    status_counts = parsed_lines.groupBy("file_name").agg(
        F.count_if(status != HEADER).alias("data_lines"),
        F.count_if(status == GOOD).alias("good_lines"),
        *(
            F.count_if(status == reason).alias(reason)
            for reason in (WRONG_FIELD_COUNT, BAD_VALUE)
        ),
    )
    # Counting first occurrences needs only one row per event, regardless of how many duplicates it has.
    first_seen = (
        parsed_lines.filter(status == GOOD)
        .groupBy("row_id")
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
    )
    first_seen_counts = first_seen.groupBy("file_name").agg(
        F.count("*").alias("first_lines")
    )
    duplicate_count = F.col("good_lines") - F.coalesce("first_lines", F.lit(0))
    return status_counts.join(first_seen_counts, "file_name", "left").select(
        *status_counts.columns, duplicate_count.alias("resent_lines")
    )
