"""Intermediate tables, materialized to shared storage so they survive executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from answercast.session import is_single_task_mode
from answercast.sources import files

CHECKPOINT_DIR_OPTION = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir` or the context's checkpoint directory. Only local mode falls back to a temp directory."""
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_OPTION, None):
        return configured_dir
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_OPTION} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="answercast-"))
            fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
            fs.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is deleted when the scratch scope or the application ends."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    if scope_dir := _scratch_scope.get():
        return posixpath.join(scope_dir, name)
    scratch_dir = posixpath.join(get_scratch_root(spark), f"answercast-{name}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running streams."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back using `spark`, which defaults to the DataFrame's session.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives the optimizer
    accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.coalesce(1) if is_single_task_mode() else materialized_df


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops. Each table is deleted once the next is written, and the last on exit."""
    scratch_dir = new_scratch_path(spark, "loop")
    counter = count()
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)

    def materialize_next(df: DataFrame) -> DataFrame:
        iteration = next(counter)
        df.write.parquet(f"{scratch_dir}/{iteration}")
        if iteration:
            fs.delete(
                files.resolve_hadoop_path(spark, f"{scratch_dir}/{iteration - 1}")[1],
                True,
            )
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{iteration}")

    try:
        yield materialize_next
    finally:
        fs.delete(hadoop_path, True)
