"""User state: running totals and recent values that summarise a user's full history for scoring.

States built from consecutive parts of a history can be merged, so state can be computed in
parallel and updated incrementally with each batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import (
    ELAPSED,
    EXPLAINED,
    FEED_ORDER,
    LABEL,
    PRIOR_VALUES,
    require_columns,
)
from answercast.functions.arrays import take_last
from answercast.operators.skew import with_join_hint, skew_safe_join
from answercast.operators.timeline import RECENT_ROWS_COL, Timeline, collect_latest_rows
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.schemas import USER_STATE_SCHEMA

STATE_COLUMNS = tuple(USER_STATE_SCHEMA.names[1:])

# Maps each tracked answer column to the state column that holds its running total.
_TOTAL_COLUMN_BY_SOURCE = {
    LABEL: "correct",
    "question_accuracy": "correct_baseline",
    ELAPSED: f"cum_{ELAPSED}",
    EXPLAINED: f"cum_{EXPLAINED}",
}
_TOTAL_COLUMNS = ("answered", *_TOTAL_COLUMN_BY_SOURCE.values())
_SOURCE_BY_LIST_COLUMN = {
    f"recent_history_{name}": name for name in _TOTAL_COLUMN_BY_SOURCE
}

LIST_COLUMNS = tuple(_SOURCE_BY_LIST_COLUMN)

State = Mapping[str, Column] | Column


def summarise_answers(
    answers: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate answers per key into totals and an array of the latest answers, including their `order_cols`.

    Both are reduced map-side, so post-shuffle cost does not grow with history length.
    """
    require_columns(
        answers, [*keys, *order_cols, *_TOTAL_COLUMN_BY_SOURCE], "the answer table"
    )
    tracked_df = answers.select(
        *keys,
        *order_cols,
        *(expr.alias(name) for name, expr in _tracked_value_exprs().items()),
    )
    sum_exprs = (
        F.coalesce(F.sum(source_col), F.lit(0)).alias(total_col)
        for source_col, total_col in _TOTAL_COLUMN_BY_SOURCE.items()
    )
    totals_df = tracked_df.groupBy(*keys).agg(
        F.count("*").alias("answered"), *sum_exprs
    )
    return totals_df.join(
        with_join_hint(
            collect_latest_rows(tracked_df, keys, order_cols, settings.recent_window)
        ),
        list(keys),
    )


def combine_summaries(
    first: DataFrame, second: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the per-user summaries of two sets of answers, even if their time ranges overlap."""
    recent_rows = take_last(
        F.sort_array(F.flatten(F.collect_list(RECENT_ROWS_COL))), settings.recent_window
    )
    sum_exprs = (F.sum(total_col).alias(total_col) for total_col in _TOTAL_COLUMNS)
    return (
        first.unionByName(second)
        .groupBy("user_id")
        .agg(*sum_exprs, recent_rows.alias(RECENT_ROWS_COL))
    )


def summary_to_state(summary_df: DataFrame) -> DataFrame:
    """Convert a summary to its key columns and the nine state columns."""
    keys = [
        name
        for name in summary_df.columns
        if name not in (*_TOTAL_COLUMNS, RECENT_ROWS_COL)
    ]
    list_exprs = {
        list_col: F.col(RECENT_ROWS_COL)[source_col]
        for list_col, source_col in _SOURCE_BY_LIST_COLUMN.items()
    }
    return summary_df.withColumns(list_exprs).select(*keys, *STATE_COLUMNS)


def build_state(
    answers: DataFrame,
    order_cols: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Build the state for each key from its answers, which must include `question_accuracy`."""
    return summary_to_state(summarise_answers(answers, keys, order_cols, settings))


def merge_state(
    old: DataFrame, new: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the state of later answers (`new`) into the state of earlier answers (`old`)."""
    joined_df = _pack_state(old, "old").join(
        with_join_hint(_pack_state(new, "new")), "user_id", "full"
    )
    return joined_df.withColumns(
        _merge_states(F.col("old"), F.col("new"), settings)
    ).select("user_id", *STATE_COLUMNS)


def attach_state(events: DataFrame, state_df: DataFrame) -> DataFrame:
    """Join user state to each event, defaulting to zeros and empty lists for users without state."""
    joined_df = skew_safe_join(events, _pack_state(state_df, "saved"), "user_id")
    return joined_df.withColumns(_fill_state_defaults(F.col("saved"))).select(
        *events.columns, *STATE_COLUMNS
    )


def state_before(timeline: Timeline, window_size: int) -> dict[str, Column]:
    """Return expressions for the state accumulated over the preceding rows of a timeline."""
    tracked_exprs = _tracked_value_exprs()
    recent_rows = timeline.recent_rows(tracked_exprs, window_size)
    return {
        "answered": timeline.history_length,
        **{
            total_col: timeline.sum_before(tracked_exprs[source_col])
            for source_col, total_col in _TOTAL_COLUMN_BY_SOURCE.items()
        },
        **{
            list_col: recent_rows[source_col]
            for list_col, source_col in _SOURCE_BY_LIST_COLUMN.items()
        },
    }


def attach_state_as_of_group(
    questions: DataFrame,
    labelled_df: DataFrame,
    saved_state_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Attach point-in-time state to each question: the user's saved state plus labelled answers from earlier groups.

    To avoid replaying the feed group by group, the three inputs are unioned into one timeline per
    user: the saved state first, then each group's questions followed by its labels.
    """
    require_columns(
        labelled_df,
        ["user_id", *FEED_ORDER, *_TOTAL_COLUMN_BY_SOURCE],
        "the answer table",
    )
    is_revealed = F.col("revealed")
    events = _pack_state(saved_state_df, "saved").withColumn("revealed", F.lit(False))
    for df, has_labels in (questions, False), (
        labelled_df.select("user_id", *FEED_ORDER, *_TOTAL_COLUMN_BY_SOURCE),
        True,
    ):
        events = events.unionByName(
            df.withColumn("revealed", F.lit(has_labels)), allowMissingColumns=True
        )
    timeline = Timeline(
        events, ["user_id"], ["group_num", "revealed", "row_id"], history=is_revealed
    )
    feed_state = state_before(timeline, settings.recent_window)
    enriched_df = timeline.with_columns(
        _merge_states(timeline.only_before(F.col("saved")), feed_state, settings)
    )
    return enriched_df.filter(~is_revealed & F.isnull("saved")).select(
        *questions.columns, *STATE_COLUMNS
    )


def _tracked_value_exprs() -> dict[str, Column]:
    """Return expressions for the tracked answer columns. Null prior values become 0; null accuracy stays null."""
    return {
        name: F.coalesce(name, F.lit(0.0)) if name in PRIOR_VALUES else F.col(name)
        for name in _TOTAL_COLUMN_BY_SOURCE
    }


def _pack_state(state_df: DataFrame, struct_col: str) -> DataFrame:
    require_columns(state_df, USER_STATE_SCHEMA.names, "the user state")
    return state_df.select("user_id", F.struct(*STATE_COLUMNS).alias(struct_col))


def _fill_state_defaults(state: State) -> dict[str, Column]:
    return {
        name: F.coalesce(
            state[name], F.array() if name in _SOURCE_BY_LIST_COLUMN else F.lit(0)
        )
        for name in STATE_COLUMNS
    }


def _merge_states(old: State, new: State, settings: Settings) -> dict[str, Column]:
    old, new = _fill_state_defaults(old), _fill_state_defaults(new)
    return {
        **{name: old[name] + new[name] for name in _TOTAL_COLUMNS},
        **{
            name: take_last(F.concat(old[name], new[name]), settings.recent_window)
            for name in _SOURCE_BY_LIST_COLUMN
        },
    }
