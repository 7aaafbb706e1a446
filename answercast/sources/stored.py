"""Incrementally updated tables, stored as plain directories of files that any reader can open.

    <folder>/predictions/delivery=scores-7/     append-only, with one partition per delivery
    <folder>/user_state/bucket=3/               upserted by rewriting the affected buckets
    <folder>/pending_group/                     fully overwritten

Spark's built-in overwrite deletes a partition before its replacement is in place, and covers only one table at a
time. All of a delivery's changes are therefore staged first, then committed by renaming. If a writer is interrupted
mid-commit, the next one completes the remaining renames. Each table supports only one writer at a time.
"""

import logging
import posixpath
import threading
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answercast.session import run_concurrently, is_single_task_mode
from answercast.sources import files
from answercast.sources.csv_files import write_csv
from answercast.sources.outputs import SCHEMA_FILE
from answercast.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

BUCKET_COL = "bucket"

_DELIVERY, _IS_NEW = "delivery", "_is_new"
# A delivery's directory moves from `_staged` to `_applied` once all its changes are committed.
_STAGED, _APPLIED = "_staged", "_applied"
# Its subdirectories hold full-table overwrites, partition-level changes, and backups of the replaced data.
_WHOLE = "whole"
_PARTS = "parts"
_REPLACED = "replaced"

_MAX_BUCKETS = 1 << 14
# Size estimate for rows that are not yet written. Only used to choose the bucket count.
_ESTIMATED_ROW_BYTES = 50
# Rebucket a table once it needs this many times its current bucket count.
_REBUCKET_FACTOR = 4
# Target number of bytes that each task sorts and writes for a large table.
_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Overwrite:
    """Rows that overwrite a whole table or, with `only_their_buckets`, only the buckets they belong to."""

    rows: DataFrame
    only_their_buckets: bool = False


# One delivery's changes, keyed by table name. A table whose name ends in `.csv` is written as CSV with headers.
TableChanges = dict[str, Append | Overwrite]


class TableStore:
    """Manages the tables in one directory, applying each labelled delivery exactly once.

    Replaced files are deleted if this instance wrote them. Files from earlier runs are archived under
    `_applied/<label>/replaced`, which is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)
        self._installing = threading.Lock()
        self._own_labels: set[str] = set()
        self._own_files: set[str] = set()

    def path(self, *names: str) -> str:
        """Return a path within the store, whether or not it exists yet."""
        return posixpath.join(self.folder, *names)

    def schema(self, name: str) -> StructType | None:
        """Return the schema of a Parquet table, or None if it was never written."""
        schema_json = files.read_json(self.spark, self.path(name, SCHEMA_FILE))
        return schema_json and StructType.fromJson(schema_json)

    def read(
        self, name: str, labels: Collection[str] | None = None
    ) -> DataFrame | None:
        """Read a Parquet table, or only the delivery partitions in `labels`. Return None if it was never written."""
        if (schema := self.schema(name)) is None:
            return None
        paths = (
            [self.path(name)]
            if labels is None
            else [self.path(name, _partition_dir_name(label)) for label in labels]
        )
        return self.spark.read.schema(schema).parquet(*paths).drop(_DELIVERY)

    def labels_in(self, name: str) -> list[str]:
        """List the labels of the deliveries that have appended to a table."""
        return [
            unquote(partition.removeprefix(f"{_DELIVERY}="))
            for partition in files.children(self.spark, self.path(name))
        ]

    def has(self, label: str) -> bool:
        """Return whether a delivery with this label is already staged or applied."""
        return any(
            files.exists(self.spark, self.path(stage, _url_encode(label)))
            for stage in (_STAGED, _APPLIED)
        )

    def apply_once(self, label: str, build_changes: Callable[[], TableChanges]) -> None:
        """Apply the result of `build_changes`, unless a delivery with this label is already staged or applied."""
        self.recover()
        if self.has(label):
            logger.info("Skipping %s, which %s already holds", label, self.folder)
            return
        with scratch_scope(self.spark), files.publishing(
            self.spark, self.path(_STAGED, _url_encode(label))
        ) as temp_dir:
            self._write(build_changes(), label, temp_dir)
            self._own_labels.add(_url_encode(label))
        self.recover()
        logger.info("Applied %s to %s", label, self.folder)

    def recover(self) -> None:
        """Commit all fully staged deliveries. Writers must call this before relying on the tables."""
        with self._installing:
            for label in files.children(self.spark, self.path(_STAGED)):
                self._install(label)
                self._own_labels.discard(label)

    def _write(
        self, changes: Mapping[str, Append | Overwrite], label: str, staging_dir: str
    ) -> None:
        def write_table(name: str, change: Append | Overwrite) -> None:
            df = change.rows
            is_append = isinstance(change, Append)
            table_dir = posixpath.join(
                staging_dir,
                _PARTS if is_append or change.only_their_buckets else _WHOLE,
                name,
            )
            target = (
                posixpath.join(table_dir, _partition_dir_name(label))
                if is_append
                else table_dir
            )
            if name.endswith(".csv"):
                write_csv(df, target)
            else:
                df.write.partitionBy(
                    [BUCKET_COL] if BUCKET_COL in df.columns else []
                ).parquet(target)
                files.write_json(
                    self.spark,
                    posixpath.join(table_dir, SCHEMA_FILE),
                    df.schema.jsonValue(),
                )

        files.make_folder(self.spark, staging_dir)
        run_concurrently(
            self.spark, *(partial(write_table, *change) for change in changes.items())
        )

    def _install(self, label: str) -> None:
        """Commit a staged delivery. Each step moves data out of staging, so a retry runs only the remaining steps."""
        for kind in _WHOLE, _PARTS:
            for name in files.children(self.spark, self.path(_STAGED, label, kind)):
                if kind == _WHOLE or not files.exists(self.spark, self.path(name)):
                    self._swap(label, kind, name)
                else:
                    for partition in files.children(
                        self.spark, self.path(_STAGED, label, kind, name)
                    ):
                        self._swap(label, kind, posixpath.join(name, partition))
        files.move(self.spark, self.path(_STAGED, label), self.path(_APPLIED, label))

    def _swap(self, label: str, kind: str, path: str) -> None:
        """Swap in a staged table or partition. Spark's unique file names identify the files this instance wrote."""
        source = self.path(_STAGED, label, kind, path)
        target = self.path(path)
        if files.exists(self.spark, target):
            if (
                existing_files := self._data_files(path)
            ) and existing_files <= self._own_files:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, target)
                file_system.delete(hadoop_path, True)
                self._own_files -= existing_files
            else:
                files.move(
                    self.spark, target, self.path(_STAGED, label, _REPLACED, path)
                )
        files.move(self.spark, source, target)
        if label in self._own_labels and f"/{_DELIVERY}=" not in path:
            self._own_files |= self._data_files(path)

    def _data_files(self, path: str) -> set[str]:
        child_paths = [
            posixpath.join(path, name)
            for name in files.children(self.spark, self.path(path))
        ]
        return {
            file for child in child_paths for file in self._data_files(child) or [child]
        }


@dataclass(frozen=True)
class BucketedTable:
    """A stored table with one row per integer `key`, partitioned into hash buckets of about `bucket_bytes`.

    Partition pruning skips the buckets that a lookup or upsert does not touch. Each range of `run_length`
    consecutive keys shares a bucket, so inserts with increasing keys affect few buckets.
    """

    tables: TableStore
    name: str
    key: str
    bucket_bytes: int = 2 << 20
    run_length: int = 1

    def read(self) -> DataFrame | None:
        """Return all rows, or None if the table was never written."""
        df = self.tables.read(self.name)
        return None if df is None else df.drop(BUCKET_COL)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys_df`."""
        df = self._in_buckets(self._count_by_bucket(keys_df))
        return df.join(keys_df.select(self.key).distinct(), self.key, "left_semi")

    def create(
        self, df: DataFrame, row_count: int | None = None, distinct: bool = False
    ) -> TableChanges:
        """Return the change that loads `df`, deduplicated if `distinct`. An approximate `row_count` avoids a scan."""
        num_buckets = self._buckets_for(
            _ESTIMATED_ROW_BYTES * (df.count() if row_count is None else row_count)
        )
        bucketed_df = self._dealt(df, num_buckets, num_buckets)
        return self._replace(bucketed_df.distinct() if distinct else bucketed_df)

    def merge(
        self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> TableChanges:
        """Return the change that rewrites the buckets affected by `updates` as `combine(existing rows, updates)`.

        `combine` must preserve every key. `updates` is read twice, so it should be materialized.
        """
        return self._rewrite(updates, combine, lambda df: df)

    def upsert(self, updates: DataFrame) -> TableChanges:
        """Return the change that replaces rows with matching keys and inserts the rest of `updates`.

        Existing and new rows are compared within each bucket, so the table is shuffled and sorted only once.
        """

        def union_with_flag(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return new_df.withColumn(_IS_NEW, F.lit(True)).unionByName(
                old_df.withColumn(_IS_NEW, F.lit(False))
            )

        def keep_latest(df: DataFrame) -> DataFrame:
            is_latest = F.col(_IS_NEW) == F.max(_IS_NEW).over(
                Window.partitionBy(BUCKET_COL, self.key)
            )
            return (
                df.withColumn(_IS_NEW, is_latest | F.isnull(self.key))
                .filter(_IS_NEW)
                .drop(_IS_NEW)
            )

        return self._rewrite(updates, union_with_flag, keep_latest)

    def _rewrite(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        transform_buckets: Callable[[DataFrame], DataFrame],
    ) -> TableChanges:
        if not (num_buckets := self._buckets):
            return self.create(updates)
        if not (update_counts := self._count_by_bucket(updates)):
            return {}
        size_bytes = files.size(
            self.tables.spark, self.tables.path(self.name)
        ) + _ESTIMATED_ROW_BYTES * sum(update_counts.values())
        if (
            target_buckets := self._buckets_for(size_bytes)
        ) >= _REBUCKET_FACTOR * num_buckets:
            return self._replace(
                transform_buckets(
                    self._dealt(
                        combine(self.read(), updates), target_buckets, target_buckets
                    )
                )
            )
        bucketed_df = self._dealt(
            combine(self._in_buckets(update_counts), updates),
            num_buckets,
            len(update_counts),
        )
        return self._replace(transform_buckets(bucketed_df), only_their_buckets=True)

    @property
    def _buckets(self) -> int:
        schema = self.tables.schema(self.name)
        return schema[BUCKET_COL].metadata["buckets"] if schema else 0

    def _buckets_for(self, size_bytes: int) -> int:
        return min(1 << (size_bytes // self.bucket_bytes).bit_length(), _MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        range_id = F.expr(f"bigint({self.key}) div {self.run_length}")
        return (
            F.pmod(F.xxhash64(range_id), F.lit(num_buckets))
            .cast("int")
            .alias(BUCKET_COL, metadata={"buckets": num_buckets})
        )

    def _count_by_bucket(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(self._buckets)).count().collect())

    def _in_buckets(self, bucket_ids: Collection[int]) -> DataFrame:
        return (
            self.tables.read(self.name)
            .filter(F.col(BUCKET_COL).isin(*bucket_ids))
            .drop(BUCKET_COL)
        )

    def _dealt(self, df: DataFrame, num_buckets: int, num_populated: int) -> DataFrame:
        """Repartition by bucket, scaling the task count with the `num_populated` buckets to bound task size."""
        df = df.select("*", self._bucket(num_buckets))
        if num_buckets == 1 and is_single_task_mode():
            return df.coalesce(1)
        num_tasks = min(num_populated * self.bucket_bytes // _TASK_BYTES, num_populated)
        is_large = num_tasks > self.tables.spark.sparkContext.defaultParallelism
        return (
            df.repartitionById(num_tasks, BUCKET_COL)
            if is_large
            else df.repartition(BUCKET_COL)
        )

    def _replace(
        self, bucketed_df: DataFrame, only_their_buckets: bool = False
    ) -> TableChanges:
        return {
            self.name: Overwrite(
                bucketed_df.sortWithinPartitions(BUCKET_COL, self.key),
                only_their_buckets,
            )
        }


def _url_encode(label: str) -> str:
    return quote(label, safe="")


def _partition_dir_name(label: str) -> str:
    return f"{_DELIVERY}={_url_encode(label)}"
