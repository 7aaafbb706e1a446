"""Read CSV files with explicit schemas and write them losslessly. All files have a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructField, StructType

from answercast.columns import ELAPSED, EXPLAINED, require_columns
from answercast.functions.text import (
    format_number_list,
    is_null_string,
    parse_flag,
    parse_number_list,
)
from answercast.sources import schemas

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable, so limit the records per file. The fastest level already gives most of the size reduction.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
# Maps column names in older exports to their current names.
_LEGACY_COLUMN_NAMES = {"timestamp": "timestamp_ms", "part": "part_num"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files to a new directory, gzipped if `compressed`. Arrays are serialized as strings like `[0.5, nan]`."""
    serialized_df = df.withColumns(
        {
            name: format_number_list(F.col(name))
            for name in _get_array_columns(df.schema)
        }
    )
    serialized_df.write.options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
    ).csv(path)


def read_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, matching columns to `schema` by position and ignoring header names."""
    return spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").schema(schema).csv(path)


def read_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, matching columns to `schema` by header name and dropping extra columns.

    All files must have the same header. A type mismatch fails the job.
    """
    options = {**_CSV_OPTIONS, "multiLine": _has_quoted_line_breaks(spark, path)}
    header_df = spark.read.options(**options).csv(path)
    renames = {
        old: new
        for old, new in _LEGACY_COLUMN_NAMES.items()
        if new not in header_df.columns
    }
    require_columns(header_df.withColumnsRenamed(renames), schema.names, path)
    types = {
        field.name: field.dataType
        for field in _with_string_fields(schema, *_get_array_columns(schema))
    }
    read_fields = [
        StructField(name, types.get(renames.get(name, name), schemas.STRING))
        for name in header_df.columns
    ]
    df = (
        spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        .schema(StructType(read_fields))
        .csv(path)
    )
    return decode_array_columns(df.withColumnsRenamed(renames), schema)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted log export. Use `uploads` for files that may contain malformed records."""
    return _parse_prior_values(
        read_by_position(
            spark, path, _with_string_fields(schemas.LOG_SCHEMA, ELAPSED, EXPLAINED)
        )
    )


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the question catalogue, preserving tags as raw strings."""
    return read_by_name(spark, path, schemas.CATALOGUE_SCHEMA)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the scoring feed, leaving label lists as strings so malformed ones can be reported rather than lost."""
    return _cast_feed_columns(
        read_by_name(
            spark, path, _with_string_fields(schemas.FEED_SCHEMA, ELAPSED, EXPLAINED)
        )
    )


def stream_feed_csv(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream feed files from a directory. The query fails if a header does not match the feed columns in order."""
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return _cast_feed_columns(
        reader.schema(_with_string_fields(schemas.FEED_SCHEMA, ELAPSED, EXPLAINED)).csv(
            path
        )
    )


def decode_array_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string-encoded arrays, then select and cast columns to match `schema`."""
    encoded_columns = [
        name
        for name in _get_array_columns(schema)
        if df.schema[name].dataType == schemas.STRING
    ]
    decoded_df = df.withColumns(
        {name: parse_number_list(F.col(name)) for name in encoded_columns}
    )
    return decoded_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def _cast_feed_columns(df: DataFrame) -> DataFrame:
    return _parse_prior_values(df).withColumn(EXPLAINED, F.col(EXPLAINED) == 1.0)


def _get_array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check for line breaks in quoted values. The extra scan is worthwhile because `multiLine` reads are not splittable."""
    quote_count = F.regexp_count("value", F.lit('"'))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType(
        [
            StructField(field.name, schemas.STRING) if field.name in names else field
            for field in schema
        ]
    )


def _parse_prior_values(df: DataFrame) -> DataFrame:
    """Parse the two prior-question columns, whose mixed formats (`True`, `1.0`, `nan`) fit no single CSV type."""
    parsed_columns = {
        ELAPSED: F.col(ELAPSED).try_cast("double"),
        EXPLAINED: parse_flag(F.col(EXPLAINED)),
    }
    for name, parsed in parsed_columns.items():
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {name}: "), F.col(name))
        )
        df = df.withColumn(
            name, F.when(~is_null_string(F.col(name)), F.coalesce(parsed, parse_error))
        )
    return df
