"""Skew-safe window functions that process hot keys in parallel."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answercast.functions.arrays import take_last
from answercast.operators.skew import (
    SEGMENT_COL,
    repartition_by_row_count,
    split_into_segments,
)

RECENT_ROWS_COL = "recent_rows"

# Aggregates carried over from other segments, stored on a segment's header row.
_CARRY_OVER_COL = "_carried"
# True for a segment's own rows, false for overlap rows from earlier segments, and null for its header row.
_IS_OWN_ROW_COL = "_is_own"
# Approximate number of `recent_rows` array elements that use as much memory as one standalone row.
_COLLECTED_PER_ROW = 6


@dataclass(frozen=True)
class _MergeableAggregate:
    """An aggregate whose partial results can be combined by the same function."""

    value: Column
    combine: Callable[[Column | str], Column]
    reaches_end: bool = False


class Timeline:
    """Builder for window expressions over each row's preceding rows, partitioned by key.

    The methods return composable column expressions, and `with_columns` evaluates them:

        timeline = Timeline(answers, ["user_id"], ["timestamp_ms", "row_id"])
        correct = timeline.sum_before(F.col("answered_correctly"))
        timeline.with_columns({"accuracy": F.try_divide(correct, timeline.index)})

    A standard window sorts all rows of a key in one task. This class splits hot keys into segments
    and gives each segment a header row with the other segments' aggregates, plus overlap rows
    copied from just before it. The results are the same as with a standard window.

    Keys must not be null, and rows that tie on `keys` and `order_cols` must be exact duplicates. If
    `history` is given, rows where it is false count only towards `index`, `countdown` and `only_before`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        history: Column | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order_cols)
        self._history = history
        self._window = Window.partitionBy(*keys, SEGMENT_COL).orderBy(
            *order_cols, _IS_OWN_ROW_COL
        )
        self._before = self._window.rowsBetween(Window.unboundedPreceding, -1)
        self._totals: dict[str, _MergeableAggregate] = {}
        self._lookback = self._gathered = 0
        # Intermediate columns, in dependency order.
        self._running: dict[str, Column] = {}
        self._lag_inputs: dict[str, Column] = {}
        self._lagged: dict[str, Column] = {}
        self._steps = self._running, self._lag_inputs, self._lagged

    @cached_property
    def index(self) -> Column:
        """The number of preceding rows."""
        return self._sum_before(F.lit(1))

    @cached_property
    def history_length(self) -> Column:
        """The number of preceding rows that count as history."""
        return self.index if self._history is None else self.sum_before(F.lit(1))

    @cached_property
    def countdown(self) -> Column:
        """The reverse row number within the key, where the last row is 1."""
        local_value, carry_over = self._carry(
            _MergeableAggregate(F.lit(1), F.sum, reaches_end=True)
        )
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        key_row_count = self._add(
            self._running,
            F.coalesce(
                F.max(carry_over).over(full_window),
                F.sum(local_value).over(full_window),
            ),
        )
        return key_row_count - self.index

    def sum_before(self, value: Column) -> Column:
        """Return the sum of non-null values over all preceding rows, or 0 if there are none."""
        return self._sum_before(self._in_history(value))

    def max_before(self, value: Column) -> Column:
        """Return the maximum value over all preceding rows."""
        return self._combine_before(_MergeableAggregate(self._in_history(value), F.max))

    def only_before(self, value: Column) -> Column:
        """Forward-fill `value` to all subsequent rows. It may be non-null in at most one row per key."""
        return self._combine_before(
            _MergeableAggregate(value, lambda column: F.first(column, ignorenulls=True))
        )

    def lag(self, value: Column, offset: int) -> Column:
        """Return the value `offset` rows before the current row, or null if there is no such row."""
        return self._lags(value, [offset])[0]

    def recent_sum(self, value: Column, window_size: int) -> Column:
        """Return the rolling sum of non-null values over the preceding `window_size` rows."""
        return self.recent_sums(value, [window_size])[0] if window_size else F.lit(0)

    def recent_sums(self, value: Column, window_sizes: Sequence[int]) -> list[Column]:
        """Return `recent_sum` for several window sizes, at a per-row cost independent of window size."""
        running_sum = self._add(
            self._running,
            F.coalesce(F.sum(self._in_history(value)).over(self._before), F.lit(0)),
        )
        return [
            running_sum - F.coalesce(lagged_sum, F.lit(0))
            for lagged_sum in self._lags(running_sum, window_sizes)
        ]

    def recent_rows(self, fields: Mapping[str, Column], window_size: int) -> Column:
        """Collect `fields` from the preceding `window_size` rows into an array of structs, oldest first."""
        self._lookback, self._gathered = (
            max(self._lookback, window_size),
            self._gathered + window_size,
        )
        row_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
        collect_expr = F.collect_list(
            F.when(F.isnotnull(_IS_OWN_ROW_COL), self._in_history(row_struct))
        )
        if self._history is None:
            return self._add(
                self._running,
                collect_expr.over(self._window.rowsBetween(-window_size, -1)),
            )
        # Collect a trailing window at each history row, then forward-fill that array to subsequent rows.
        history_window = self._window.orderBy(
            self._history, *self._order, _IS_OWN_ROW_COL
        ).rowsBetween(1 - window_size, 0)
        collected_rows = self._add(
            self._running, self._in_history(collect_expr.over(history_window))
        )
        return self._add(
            self._lagged,
            F.coalesce(
                F.last(collected_rows, ignorenulls=True).over(self._before), F.array()
            ),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return the rows with `columns` added or replaced. Hot-key detection runs eagerly."""
        segments = split_into_segments(self._rows, self._keys, self._order)
        df = segments.rows.withColumn(_IS_OWN_ROW_COL, F.lit(True))
        if segments.of_split_keys is None:
            df = df.withColumn(
                _CARRY_OVER_COL,
                F.struct(*(F.lit(None).alias(name) for name in self._totals)),
            )
        else:
            df = df.unionByName(
                self._context_rows(segments.of_split_keys), allowMissingColumns=True
            )
        weighted_row_count = segments.row_count * (
            1 + self._gathered / _COLLECTED_PER_ROW
        )
        df = repartition_by_row_count(df, weighted_row_count, *segments.identity)
        for step in filter(None, self._steps):
            df = df.withColumns(step)
        passthrough_cols = [name for name in self._rows.columns if name not in columns]
        return df.filter(F.col(_IS_OWN_ROW_COL)).select(
            *passthrough_cols, *(column.alias(name) for name, column in columns.items())
        )

    def _add(self, step: dict[str, Column], column: Column) -> Column:
        return F.col(self._name(step, column))

    def _name(self, step: dict[str, Column], column: Column) -> str:
        name = f"_step{sum(map(len, self._steps))}"
        step[name] = column
        return name

    def _carry(self, aggregate: _MergeableAggregate) -> tuple[Column, Column]:
        """Register `aggregate` and return its input on the segment's own rows and its carry-over on the header row."""
        name = f"_total{len(self._totals)}"
        self._totals[name] = aggregate
        return F.when(F.col(_IS_OWN_ROW_COL), aggregate.value), F.col(
            f"{_CARRY_OVER_COL}.{name}"
        )

    def _in_history(self, value: Column) -> Column:
        return value if self._history is None else F.when(self._history, value)

    def _sum_before(self, value: Column) -> Column:
        return F.coalesce(
            self._combine_before(_MergeableAggregate(value, F.sum)), F.lit(0)
        )

    def _combine_before(self, aggregate: _MergeableAggregate) -> Column:
        return self._add(
            self._running,
            aggregate.combine(F.coalesce(*self._carry(aggregate))).over(self._before),
        )

    def _lags(self, value: Column, offsets: Sequence[int]) -> list[Column]:
        self._lookback = max(self._lookback, *offsets)
        is_data_row = F.col(_IS_OWN_ROW_COL).isNotNull()
        if self._history is None:
            name = self._name(self._lag_inputs, F.when(is_data_row, value))
            return [
                self._add(self._lagged, F.lag(name, offset).over(self._window))
                for offset in offsets
            ]
        name = self._name(
            self._lag_inputs,
            F.when(is_data_row & self._history, F.struct(value.alias("value"))),
        )
        lags = (
            F.expr(f"lag({name}, {offset}) IGNORE NULLS").over(self._window)
            for offset in offsets
        )
        return [self._add(self._lagged, lag["value"]) for lag in lags]

    def _context_rows(self, hot_rows_df: DataFrame) -> DataFrame:
        """Build the header row and the overlap rows from earlier segments for each segment of a hot key.

        The header row is null in every data column, so it sorts first.
        """
        key_window = Window.partitionBy(*self._keys).orderBy(SEGMENT_COL)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_over_exprs = (
            aggregate.combine(name)
            .over(full_window if aggregate.reaches_end else preceding_window)
            .alias(name)
            for name, aggregate in self._totals.items()
        )
        summaries_df = self._summaries(hot_rows_df).withColumn(
            _CARRY_OVER_COL, F.struct(*carry_over_exprs)
        )
        if not self._lookback:
            return summaries_df.select(*self._keys, SEGMENT_COL, _CARRY_OVER_COL)

        # A segment may have fewer history rows than the lookback, or none, so merge tails and forward-fill them.
        has_tail = F.size("_tail") > 0
        tail_window = (
            Window.partitionBy(*self._keys, has_tail)
            .orderBy(SEGMENT_COL)
            .rowsBetween(1 - self._lookback, 0)
        )
        merged_tail = take_last(
            F.flatten(F.collect_list("_tail").over(tail_window)), self._lookback
        )
        overlap_rows = F.coalesce(
            F.last("_pooled", ignorenulls=True).over(preceding_window), F.array()
        )
        context_df = (
            summaries_df.withColumn("_pooled", F.when(has_tail, merged_tail))
            .withColumn("_rows", F.concat(F.array(F.lit(None)), overlap_rows))
            .withColumn("_row", F.explode("_rows"))
        )
        is_header = F.isnull("_row")
        metadata_exprs = F.when(is_header, F.col(_CARRY_OVER_COL)).alias(
            _CARRY_OVER_COL
        ), F.when(~is_header, False).alias(_IS_OWN_ROW_COL)
        return context_df.select(*self._keys, SEGMENT_COL, "_row.*", *metadata_exprs)

    def _summaries(self, hot_rows_df: DataFrame) -> DataFrame:
        """Compute each segment's aggregates and collect its last rows, up to the lookback size, as `_tail`.

        Both are reduced map-side, so the rows of a hot key are shuffled only once.
        """
        segment_keys = [*self._keys, SEGMENT_COL]
        agg_exprs = (
            aggregate.combine(aggregate.value).alias(name)
            for name, aggregate in self._totals.items()
        )
        totals_df = hot_rows_df.groupBy(*segment_keys).agg(F.count("*"), *agg_exprs)
        if not self._lookback:
            return totals_df
        reverse_rank = F.row_number().over(
            Window.partitionBy(*segment_keys).orderBy(*map(F.desc, self._order))
        )
        history_df = (
            hot_rows_df if self._history is None else hot_rows_df.filter(self._history)
        )
        last_rows_df = history_df.withColumn("_place", reverse_rank).filter(
            F.col("_place") <= self._lookback
        )
        tail = F.sort_array(
            F.collect_list(_sortable_struct(self._rows, self._keys, self._order))
        ).alias("_tail")
        joined_df = totals_df.join(
            last_rows_df.groupBy(*segment_keys).agg(tail).hint("merge"),
            segment_keys,
            "left",
        )
        return joined_df.withColumn("_tail", F.coalesce("_tail", F.array()))


def get_latest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    limit: int | None,
    rank_col: str,
) -> DataFrame:
    """Return each key's latest `limit` rows (all for 0 or None), ranked in `rank_col` with the newest as 1."""
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit and limit <= group_limit_threshold:
        # Up to this threshold, Spark applies the per-key limit before the shuffle.
        descending_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
        ranked_df = rows.withColumn(
            rank_col, F.row_number().over(descending_window)
        ).filter(F.col(rank_col) <= limit)
        return ranked_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))
    timeline = Timeline(rows, keys, order_cols)
    ranked_df = timeline.with_columns({rank_col: timeline.countdown})
    return ranked_df.filter(F.col(rank_col) <= limit) if limit else ranked_df


def collect_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return one row per key, with its latest `limit` rows in the `RECENT_ROWS_COL` array, oldest first."""
    recent_rows = F.sort_array(F.collect_list(_sortable_struct(rows, keys, order_cols)))
    return (
        get_latest_rows(rows, keys, order_cols, limit, "_place")
        .groupBy(*keys)
        .agg(recent_rows.alias(RECENT_ROWS_COL))
    )


def _sortable_struct(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    return F.struct(
        *order_cols,
        *(name for name in rows.columns if name not in (*keys, *order_cols)),
    )
