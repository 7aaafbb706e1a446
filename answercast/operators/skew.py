"""Utilities for bounding task size when data is skewed.

A single shared account, popular question or resent event can make up a third of a table.
These helpers detect such hot keys by sampling and distribute their rows across tasks. Sampling
affects only partitioning: every row is processed, and results do not depend on the sample.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from answercast.operators.tables import create_local_table
from answercast.session import is_single_task_mode
from answercast.sources import schemas
from answercast.sources.scratch import materialize

SEGMENT_COL = "_segment"

# Session options and their defaults. They affect performance only, not results.
SEGMENT_ROWS_OPTION = "spark.answercast.segmentRows"
DEFAULT_SEGMENT_ROWS = 25_000
BROADCAST_ROWS_OPTION = "spark.answercast.broadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000

# Approximate cap on the segment count; segments grow beyond the configured size to respect it. This limits
# the boundaries this module collects to the driver. The boundary limit leaves headroom for sampling variance.
MAX_SEGMENTS = 100_000
_MAX_BOUNDARIES = 2 * MAX_SEGMENTS

# Detecting hot keys needs a higher sampling rate than range-partitioning a whole table.
_SAMPLES_PER_KEY_SEGMENT = 32
_SAMPLES_PER_TABLE_SEGMENT = 4
# Maximum number of segments of narrow rows that one task may sort or aggregate.
_SEGMENTS_PER_TASK = 20
_SEARCH_FAN_OUT = 32
_MAX_FILTER_VALUES = 200
_POSITION_COL = "_position"
_DUPLICATE_BLOCK_COL = "_copy_block"


@dataclass(frozen=True)
class SegmentedRows:
    """Rows with a `SEGMENT_COL` ID that is non-decreasing in each key's sort order.

    `of_split_keys` holds the rows of keys that span multiple segments, or None if there are none.
    `identity` lists the columns that identify a segment, and `row_count` is estimated from the sample.
    """

    rows: DataFrame
    of_split_keys: DataFrame | None
    identity: tuple[str, ...]
    row_count: int


def get_segment_size(spark: SparkSession, total: int) -> int:
    """Return the row count above which a key is split, for a table with `total` rows."""
    configured_size = int(
        spark.conf.get(SEGMENT_ROWS_OPTION, str(DEFAULT_SEGMENT_ROWS))
    )
    return max(configured_size, math.ceil(total / MAX_SEGMENTS))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_OPTION, str(DEFAULT_BROADCAST_ROWS)))


def fits_single_task(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count suits single-task mode. Data small enough to broadcast fits in one task."""
    return rows <= get_broadcast_row_limit(spark)


def split_into_segments(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> SegmentedRows:
    """Split each hot key into consecutive ranges of `order_cols`. Every other key stays in one segment.

    Rows that tie on `keys` and `order_cols` must be exact duplicates.
    """
    boundaries, row_count = _estimate_boundaries_and_row_count(rows, keys, order_cols)
    if duplicate_boundaries := {
        boundary
        for boundary, next_boundary in pairwise(boundaries)
        if boundary == next_boundary
    }:
        rows = _salt_duplicates(rows, [*keys, *order_cols], list(duplicate_boundaries))
        order_cols = [*order_cols, _DUPLICATE_BLOCK_COL]
        boundaries = _find_hot_key_boundaries(rows, keys, order_cols)
    segmented_df = _assign_segment_ids(rows, [*keys, *order_cols], boundaries).drop(
        _DUPLICATE_BLOCK_COL
    )
    if not boundaries:
        return SegmentedRows(segmented_df, None, tuple(keys), row_count)
    return SegmentedRows(
        segmented_df,
        _filter_to_boundary_keys(segmented_df, keys, boundaries),
        (*keys, SEGMENT_COL),
        row_count,
    )


def with_lead_columns(rows: DataFrame, order_col: str, **values: str) -> DataFrame:
    """Add columns from the next row in the global order of `order_col`, which must be unique.

    Each keyword maps a new column to its source column. The table is range-partitioned and each
    range gets a copy of the next range's first row, so no task needs more than its own range.
    """
    window = Window.partitionBy(SEGMENT_COL).orderBy(order_col)
    lead_exprs = {name: F.lead(source).over(window) for name, source in values.items()}
    if is_single_task_mode():
        return (
            rows.coalesce(1)
            .withColumn(SEGMENT_COL, F.spark_partition_id())
            .withColumns(lead_exprs)
            .drop(SEGMENT_COL)
        )
    rows = materialize(rows)
    boundaries = _find_range_boundaries(rows, order_col)
    segmented_df = _assign_segment_ids(rows, [order_col], boundaries).withColumn(
        "_is_own", F.lit(True)
    )
    overlap_df = _filter_to_boundary_keys(
        segmented_df, [order_col], boundaries
    ).withColumns({SEGMENT_COL: F.col(SEGMENT_COL) - 1, "_is_own": F.lit(False)})
    return (
        segmented_df.unionByName(overlap_df)
        .withColumns(lead_exprs)
        .filter("_is_own")
        .drop(SEGMENT_COL, "_is_own")
    )


def skew_safe_join(
    events: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Join `events` to a narrow lookup table, or only its selected `columns`, handling skew in `key`.

    `how` is `left` or `inner`. The lookup table is counted, so it should be materialized.
    A small table is broadcast. A large one uses a shuffle join, except for its hot-key rows.
    Those are also counted, and are salted instead of broadcast if there are many per key.
    """
    spark = events.sparkSession
    can_broadcast = _cached_row_count(lookup_df) <= get_broadcast_row_limit(spark)
    lookup_df = lookup_df.select(key, *columns) if columns else lookup_df
    if can_broadcast:
        return events.join(
            (
                with_join_hint(lookup_df)
                if is_single_task_mode()
                else F.broadcast(lookup_df)
            ),
            key,
            how,
        )
    boundaries = _find_hot_key_boundaries(events, [key], [])
    if not boundaries:
        return events.join(lookup_df, key, how)
    hot_keys_df = _broadcast_local_table(
        spark, list(set(boundaries)), events.select(key).schema
    )
    hot_events_df, hot_lookup_df = (
        df.join(hot_keys_df, key, "left_semi") for df in (events, lookup_df)
    )
    if hot_lookup_df.count() <= max(
        get_broadcast_row_limit(spark), len(set(boundaries))
    ):
        hot_joined_df = hot_events_df.join(F.broadcast(hot_lookup_df), key, how)
    else:
        hot_joined_df = _salted_join(
            hot_events_df, hot_lookup_df, key, how, Counter(boundaries)
        )
    return (
        events.join(hot_keys_df, key, "left_anti")
        .join(lookup_df, key, how)
        .unionByName(hot_joined_df)
    )


def make_membership_flagger(
    members_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that flags rows whose `key` is in `members_df`. The distinct keys are computed once."""
    keys_df = members_df.select(key).distinct()
    collected_keys = [
        value for (value,) in keys_df.limit(_MAX_FILTER_VALUES + 1).collect()
    ]
    if len(collected_keys) <= _MAX_FILTER_VALUES:
        return lambda rows, flag_col: rows.withColumn(
            flag_col, F.col(key).isin(collected_keys)
        )
    materialized_keys_df = materialize(keys_df)
    return lambda rows, flag_col: skew_safe_join(
        rows, materialized_keys_df.withColumn(flag_col, F.lit(True)), key
    ).fillna(False, [flag_col])


def deduplicate_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Deduplicate the rows of hot keys, so that the remaining duplicates can be dropped after a later shuffle.

    Also returns the estimated input row count, or 0 if the input is small.
    """
    boundaries, row_count = _estimate_boundaries_and_row_count(rows, [key], [])
    if not boundaries:
        return rows, row_count
    hot_keys_df = _broadcast_local_table(
        rows.sparkSession, list(set(boundaries)), rows.select(key).schema
    )
    is_hot_key = rows[key].eqNullSafe(hot_keys_df[key])
    return (
        rows.join(hot_keys_df, is_hot_key, "left_anti").union(
            rows.join(hot_keys_df, is_hot_key, "left_semi").distinct()
        ),
        row_count,
    )


def coalesce_if_single_task(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition in single-task mode, so that aggregations and joins need no shuffle."""
    return rows.coalesce(1) if is_single_task_mode() else rows


def with_join_hint(df: DataFrame) -> DataFrame:
    """In single-task mode, hint a shuffle hash join on the right side of a join to avoid a separate broadcast job."""
    return df.coalesce(1).hint("shuffle_hash") if is_single_task_mode() else df


def repartition_for_explode(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores before an explode. AQE would otherwise coalesce the small input partitions."""
    return (
        rows
        if is_single_task_mode()
        else rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)
    )


def repartition_by_row_count(rows: DataFrame, count: float, *by: str) -> DataFrame:
    """Repartition data equivalent to `count` narrow rows into fixed-size partitions, if it needs more than one.

    AQE sizes partitions by compressed bytes, which is a poor estimate of the memory a sort or aggregation needs.
    """
    spark = rows.sparkSession
    if (
        is_single_task_mode()
        or (
            num_partitions := math.ceil(
                count / (_SEGMENTS_PER_TASK * get_segment_size(spark, count))
            )
        )
        <= 1
    ):
        return rows
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *by
    )


@lru_cache(maxsize=8)
def _cached_row_count(df: DataFrame) -> int:
    """Return the row count, cached because a job often joins the same lookup table several times."""
    return df.count()


def _salted_join(
    events: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    boundary_counts: Counter[Row],
) -> DataFrame:
    """Join on a salted key, replicating lookup rows to every salt bucket. A key with n boundaries gets n + 1 buckets."""
    bucket_schema = StructType(
        [events.schema[key], *schemas.schema(_parts=schemas.INT)]
    )
    bucket_counts_df = _broadcast_local_table(
        events.sparkSession,
        [(*boundary, count + 1) for boundary, count in boundary_counts.items()],
        bucket_schema,
    )
    salted_df = events.join(bucket_counts_df, key).withColumn(
        "_parts", F.pmod(F.hash(*events.columns), F.col("_parts"))
    )
    replicated_df = lookup_df.join(bucket_counts_df, key).withColumn(
        "_parts", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return salted_df.join(replicated_df, [key, "_parts"], how).drop("_parts")


def _broadcast_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    return F.broadcast(create_local_table(spark, rows, schema))


def _find_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[Row]:
    """Return sorted boundaries (`keys`, then `order_cols`) spaced about one segment apart within each key."""
    return _estimate_boundaries_and_row_count(rows, keys, order_cols)[0]


def _estimate_boundaries_and_row_count(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[list[Row], int]:
    """Estimate hot-key boundaries and the row count from a sample. The count is 0 if the input is known to be small."""
    if is_single_task_mode():
        return [], 0
    spark = rows.sparkSession
    position = [*keys, *order_cols]
    min_segment_size = get_segment_size(spark, 0)
    step = min(min_segment_size, _SAMPLES_PER_KEY_SEGMENT)
    sample_df = (
        rows.select(*position)
        .sample(fraction=step / min_segment_size, seed=0)
        .persist()
    )
    try:
        if (sample_count := sample_df.count()) < step:
            return [], 0
        # Estimate the table size from the sample, then downsample if the segment size has to grow.
        estimated_count = sample_count * min_segment_size // step
        downsampled_df = sample_df.sample(
            fraction=min_segment_size / get_segment_size(spark, estimated_count), seed=1
        )
        ranked_df = downsampled_df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*position))
        )
        boundaries_df = (
            ranked_df.filter(F.col("_rank") % step == 0)
            .drop("_rank")
            .orderBy(*position)
            .limit(_MAX_BOUNDARIES)
        )
        return boundaries_df.collect(), estimated_count
    finally:
        sample_df.unpersist()


def _find_range_boundaries(rows: DataFrame, order_col: str) -> list[Row]:
    """Return sorted `order_col` values spaced about one segment apart, or closer if needed to use all cores."""
    spark, row_count = rows.sparkSession, rows.count()
    num_ranges = max(
        math.ceil(row_count / get_segment_size(spark, row_count)),
        spark.sparkContext.defaultParallelism,
    )
    step = _SAMPLES_PER_TABLE_SEGMENT
    sample_df = rows.select(order_col).sample(
        fraction=min(1.0, num_ranges * step / max(row_count, 1)), seed=0
    )
    return (
        sample_df.orderBy(order_col)
        .limit(_MAX_BOUNDARIES * step)
        .collect()[step - 1 :: step]
    )


def _assign_segment_ids(
    rows: DataFrame, position: Sequence[str], boundaries: Sequence[Row]
) -> DataFrame:
    """Set `SEGMENT_COL` to the number of boundaries at or before each row.

    The search is hierarchical, so each row is checked against at most a few dozen boundaries per
    level. The top level is inlined as literals, and each lower level is one broadcast join.
    """
    if not boundaries:
        return rows.withColumn(SEGMENT_COL, F.lit(0))
    position_type = rows.select(*position).schema.toNullable()
    stride = 1
    while stride * _SEARCH_FAN_OUT <= len(boundaries):
        stride *= _SEARCH_FAN_OUT
    top_boundaries = [
        F.struct(*map(F.lit, boundary)).cast(position_type)
        for boundary in boundaries[stride - 1 :: stride]
    ]
    rows = rows.withColumn(_POSITION_COL, F.struct(*position)).withColumn(
        SEGMENT_COL, stride * _count_preceding_boundaries(top_boundaries)
    )
    while stride > 1:
        span, stride = stride, stride // _SEARCH_FAN_OUT
        level_rows = [
            (start, boundaries[start + stride - 1 : start + span - 1 : stride])
            for start in range(0, len(boundaries), span)
        ]
        level_schema = schemas.schema(
            **{SEGMENT_COL: schemas.INT, "_cuts": ArrayType(position_type)}
        )
        level_boundaries = [
            F.get("_cuts", index) for index in range(_SEARCH_FAN_OUT - 1)
        ]
        rows = rows.join(
            _broadcast_local_table(rows.sparkSession, level_rows, level_schema),
            SEGMENT_COL,
            "left",
        )
        rows = rows.withColumn(
            SEGMENT_COL,
            F.col(SEGMENT_COL) + stride * _count_preceding_boundaries(level_boundaries),
        ).drop("_cuts")
    return rows.drop(_POSITION_COL)


def _count_preceding_boundaries(
    boundaries: Sequence[Column], offset: int = 0
) -> Column:
    """Count the sorted `boundaries` at or before the row using binary search. Null boundaries sort last."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_half_result = _count_preceding_boundaries(
        boundaries[mid + 1 :], offset + mid + 1
    )
    return F.when(boundaries[mid] <= F.col(_POSITION_COL), upper_half_result).otherwise(
        _count_preceding_boundaries(boundaries[:mid], offset)
    )


def _filter_to_boundary_keys(
    rows: DataFrame, keys: Sequence[str], boundaries: Sequence[Row]
) -> DataFrame:
    """Keep rows whose keys match a boundary. A short single-column key list uses an IN filter for predicate pushdown."""
    key_values = list({boundary[: len(keys)] for boundary in boundaries})
    if len(keys) == 1 and len(key_values) <= _MAX_FILTER_VALUES:
        return rows.filter(F.col(keys[0]).isin([value for (value,) in key_values]))
    return rows.join(
        _broadcast_local_table(
            rows.sparkSession, key_values, rows.select(*keys).schema
        ),
        list(keys),
        "left_semi",
    )


def _salt_duplicates(
    rows: DataFrame, position: Sequence[str], duplicate_boundaries: Sequence[Row]
) -> DataFrame:
    """Assign block IDs to the duplicate rows at `duplicate_boundaries`, so they can be split across segments.

    Duplicates are indistinguishable, and a random salt could change when a task is retried. They
    are therefore counted and then regenerated with deterministic block IDs.
    """
    position_schema = schemas.schema(
        **{_POSITION_COL: rows.select(*position).schema.toNullable()}
    )
    hot_positions_df = _broadcast_local_table(
        rows.sparkSession,
        [(boundary,) for boundary in duplicate_boundaries],
        position_schema,
    )
    is_hot_position = F.struct(*position) == F.col(_POSITION_COL)
    duplicate_groups = rows.join(
        hot_positions_df, is_hot_position, "left_semi"
    ).groupBy(*rows.columns)
    counts_df = materialize(duplicate_groups.agg(F.count("*").alias("_copies")))
    min_block_size = math.ceil(get_segment_size(rows.sparkSession, 0) / 4)
    block_size = F.greatest(
        F.lit(min_block_size), F.ceil(F.col("_copies") / MAX_SEGMENTS)
    )
    blocks_df = counts_df.withColumn(
        _DUPLICATE_BLOCK_COL,
        F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, block_size)),
    )
    blocks_df = repartition_for_explode(blocks_df, *position, _DUPLICATE_BLOCK_COL)
    copy_indices = F.sequence(
        F.lit(1), F.least(block_size, F.col("_copies") - F.col(_DUPLICATE_BLOCK_COL))
    )
    salted_df = blocks_df.withColumn("_member", F.explode(copy_indices)).drop(
        "_copies", "_member"
    )
    return (
        rows.join(hot_positions_df, is_hot_position, "left_anti")
        .withColumn(_DUPLICATE_BLOCK_COL, F.lit(0))
        .unionByName(salted_df)
    )
