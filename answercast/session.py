"""Spark session setup and parallelism controls."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_single_task_mode: ContextVar[bool] = ContextVar("in_one_task", default=False)


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("answercast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def with_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options. Streaming queries started inside the block retain the overrides."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle.

    The steps inherit the caller's job group. Results are returned in the order of `steps`.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def one_task(enabled: bool = True) -> Iterator[None]:
    """Set single-task mode for a block whose row count is known to fit in one task.

    When enabled, operators skip skewed-key detection and keep intermediate tables in one partition to
    avoid shuffles. This eliminates most Spark jobs for a small batch without changing the results.
    """
    token = _single_task_mode.set(enabled)
    try:
        yield
    finally:
        _single_task_mode.reset(token)


def is_single_task_mode() -> bool:
    """Return whether `one_task` has enabled single-task mode in the current context."""
    return _single_task_mode.get()
