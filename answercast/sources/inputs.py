"""Path resolution and readers for a job's input tables."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answercast.columns import QUESTION_FEATURES, LABEL, PRIOR_VALUES, require_columns
from answercast.functions.formulas import is_question
from answercast.sources import csv_files, files, schemas

ANSWER_COLUMNS = (
    "row_id",
    "timestamp_ms",
    "user_id",
    "content_id",
    LABEL,
    *PRIOR_VALUES,
)
MODEL_SETTINGS_FILE = "model_settings.json"

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
_DEFAULT_FILE_NAMES = {
    "log": "interactions.parquet",
    "catalogue": "questions.parquet",
    "feed": "scoring_events.parquet",
    "user_state": "user_summaries.parquet",
    "uploads": "log_uploads.parquet",
    "models": "model_nodes.parquet",
}


@dataclass(frozen=True)
class InputPaths:
    """Input table paths, defaulting to the standard file names in `folder` unless overridden per table.

    Paths ending in `.csv`, `.csv.gz` or `.csv.bz2` are read as CSV, all others as Parquet. If
    `item_features` is not set, jobs compute the question features from the log.
    """

    folder: str | None = None
    log: str | None = None
    catalogue: str | None = None
    feed: str | None = None
    user_state: str | None = None
    uploads: str | None = None
    models: str | None = None
    item_features: str | None = None

    def has(self, table: str) -> bool:
        """Return whether `table` has an explicit or default path."""
        return bool(getattr(self, table)) or (
            self.folder is not None and table in _DEFAULT_FILE_NAMES
        )

    def of(self, table: str) -> str:
        """Resolve the path of an input table."""
        if not self.has(table):
            raise ValueError(f"no location given for {table}")
        return getattr(self, table) or posixpath.join(
            self.folder, _DEFAULT_FILE_NAMES[table]
        )


DataLocation = str | InputPaths


class ProvenanceMismatchError(ValueError):
    """Raised when a saved artifact's inputs or settings do not match those of the current run."""


class Inputs:
    """Reads input tables with explicit schemas and validates required columns. `used` tracks the tables requested."""

    def __init__(self, spark: SparkSession, data: DataLocation):
        self.spark = spark
        self.locations = data if isinstance(data, InputPaths) else InputPaths(str(data))
        self.used: set[str] = set()
        self.identity = cache(self._identity)

    def log(self) -> DataFrame:
        """Read the full event log, including answers and lectures."""
        return self._read("log", schemas.LOG_SCHEMA, csv_files.read_log_csv)

    def answers(self) -> DataFrame:
        """Read the answer events from the log, excluding lectures."""
        return self.log().filter(is_question()).select(*ANSWER_COLUMNS)

    def catalogue(self) -> DataFrame:
        """Read one row per question, with `content_id` as the join key to events. Empty tags become null."""
        questions_df = self._read(
            "catalogue", schemas.CATALOGUE_SCHEMA, csv_files.read_catalogue_csv
        )
        tags = F.nullif(F.col("tags"), F.lit(""))
        return questions_df.select(
            F.col("question_id").alias("content_id"), "part_num", tags.alias("tags")
        )

    def feed(self) -> DataFrame:
        """Read the grouped events to be scored."""
        return self._read("feed", schemas.FEED_SCHEMA, csv_files.read_feed_csv)

    def uploads(self) -> DataFrame:
        """Read the raw lines of uploaded log files."""
        return read_parquet(self.spark, schemas.UPLOADS_SCHEMA, self._path("uploads"))

    def model_nodes(self, recent_window: int | None = None) -> DataFrame:
        """Read saved models from a single node table or a training run's `models` directory.

        Raises `ProvenanceMismatchError` if a model was trained with a different `recent_window`.
        """
        path = self._path("models")
        node_paths = files.find_in_subfolders(self.spark, path, "nodes") or [path]
        for model_dir in (
            posixpath.dirname(node_path.rstrip("/")) for node_path in node_paths
        ):
            model_settings = (
                files.read_json(
                    self.spark, posixpath.join(model_dir, MODEL_SETTINGS_FILE)
                )
                or {}
            )
            trained_window = model_settings.get("recent_window", recent_window)
            if recent_window and trained_window != recent_window:
                raise ProvenanceMismatchError(
                    f"{model_dir} was trained with recent_window {trained_window}, not {recent_window}"
                )
        return read_parquet(self.spark, schemas.MODEL_NODES_SCHEMA, *node_paths)

    def user_state(self, recent_window: int | None = None) -> DataFrame:
        """Read the saved user state, accepting native or string-encoded arrays.

        If `recent_window` is given, a row with an inconsistent history length fails the job that reads it.
        """
        path = self._path("user_state")
        schema = schemas.USER_STATE_SCHEMA
        raw_df = (
            csv_files.read_by_name(self.spark, path, schema)
            if _is_csv(path)
            else self.spark.read.parquet(path)
        )
        require_columns(raw_df, schema.names, path)
        state_df = csv_files.decode_array_columns(raw_df, schema)
        return (
            _validate_recent_window(state_df, recent_window)
            if recent_window
            else state_df
        )

    def item_features(self) -> DataFrame:
        """Read `content_id` and the ten feature columns from a saved question feature table."""
        types = {
            name: schemas.INT if name == "tag_count" else schemas.DOUBLE
            for name in QUESTION_FEATURES
        }
        schema = schemas.schema(content_id=schemas.BIGINT, **types)
        return self._read(
            "item_features",
            schema,
            lambda spark, path: csv_files.read_by_name(spark, path, schema),
        )

    def _read(
        self,
        table: str,
        schema: StructType,
        read_csv: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        path = self._path(table)
        return (
            read_csv(self.spark, path)
            if _is_csv(path)
            else read_parquet(self.spark, schema, path)
        )

    def _path(self, table: str) -> str:
        self.used.add(table)
        return self.locations.of(table)

    def _identity(self, table: str) -> str:
        """Fingerprint an input for change detection, using file metadata without reading the contents."""
        if not self.locations.has(table) or not files.glob_exists(
            self.spark, path := self.locations.of(table)
        ):
            return "absent"
        files_df = self.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        last_modified = F.max(F.unix_millis("modificationTime"))
        file_count, total_bytes, last_modified_ms = files_df.agg(
            F.count("*"), F.sum("length"), last_modified
        ).first()
        return f"{path} ({file_count} files, {total_bytes} bytes, changed at {last_modified_ms} ms)"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema, failing on missing columns that Spark would silently fill with nulls."""
    require_columns(spark.read.parquet(*paths), schema.names, paths[0])
    return spark.read.schema(schema).parquet(*paths)


def _validate_recent_window(state_df: DataFrame, recent_window: int) -> DataFrame:
    """Embed a history length check in `answered`. Every feature reads that column, so no extra scan is needed."""
    history_length = F.size(f"recent_history_{LABEL}")
    error_template = f"the saved state does not fit recent_window {recent_window}: user %d has a list of %d"
    length_error = F.raise_error(
        F.format_string(error_template, "user_id", history_length)
    )
    has_invalid_length = history_length != F.least("answered", F.lit(recent_window))
    return state_df.withColumn(
        "answered",
        F.when(has_invalid_length, length_error).otherwise(F.col("answered")),
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(_CSV_SUFFIXES)
