"""Replay a labelled log as a feed, with labels delayed by one group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import EXPLAINED, LABEL, LABEL_LIST
from answercast.functions.text import format_number_list
from answercast.operators.skew import (
    repartition_by_row_count,
    skew_safe_join,
    deduplicate_hot_keys,
)
from answercast.operators.timeline import Timeline
from answercast.sources.schemas import FEED_SCHEMA
from answercast.sources.scratch import materialize

_BUNDLE_KEYS = ["user_id", "timestamp_ms"]
# Approximate number of bundles per range of consecutive groups. Each range is processed by one task
# and also includes the preceding group, whose labels it needs.
_BUNDLES_PER_RANGE = 2500


def replay_feed(log: DataFrame, bundles_per_group: int) -> DataFrame:
    """Convert the log to a feed that contains each event exactly once.

    Bundles are ordered round-robin: every user's first, then every user's second, and so on. No group spans two rounds.
    """
    if bundles_per_group < 1:
        raise ValueError("bundles_per_group must be at least 1")
    deduplicated_log, row_count = deduplicate_hot_keys(log, "row_id")
    events = deduplicated_log.join(
        _assign_bundle_groups(log, bundles_per_group), _BUNDLE_KEYS
    )
    groups_per_range = max(_BUNDLES_PER_RANGE // bundles_per_group, 1)
    current_range, next_group_range = (
        F.floor((F.col("group_num") + offset) / groups_per_range) for offset in (0, 1)
    )
    events_with_range = events.withColumn(
        "range", F.explode(F.sequence(current_range, next_group_range))
    )
    event_struct = F.struct(
        "row_id",
        LABEL,
        *(
            name
            for name in FEED_SCHEMA.names
            if name in log.columns and name != "row_id"
        )
    )
    grouped_events = (
        repartition_by_row_count(events_with_range, row_count, "range")
        .distinct()
        .groupBy("range", "group_num")
    )
    groups = grouped_events.agg(
        F.sort_array(F.collect_list(event_struct)).alias("members")
    )
    range_window = Window.partitionBy("range").orderBy("group_num")
    previous_labels = F.lag(
        format_number_list(F.col("members")[LABEL]), default="[]"
    ).over(range_window)
    groups = groups.withColumns(
        {LABEL_LIST: previous_labels, "carrier": F.col("members")[0]["row_id"]}
    )
    feed_rows = groups.filter(F.col("range") == current_range).select(
        "group_num", LABEL_LIST, "carrier", F.inline("members")
    )
    first_row_labels = F.when(F.col("row_id") == F.col("carrier"), F.col(LABEL_LIST))
    had_explanation = F.when(F.col(EXPLAINED).isin(0.0, 1.0), F.col(EXPLAINED) == 1.0)
    return feed_rows.withColumns(
        {LABEL_LIST: first_row_labels, EXPLAINED: had_explanation}
    ).select(*FEED_SCHEMA.names)


def _assign_bundle_groups(log: DataFrame, size: int) -> DataFrame:
    """Assign a `group_num` to each bundle, without requiring a user, a round or the list of rounds to fit in one task."""
    user_timeline = Timeline(
        materialize(log.select(*_BUNDLE_KEYS).distinct()), ["user_id"], ["timestamp_ms"]
    )
    bundles = materialize(user_timeline.with_columns({"turn": user_timeline.index}))

    groups_per_round = bundles.groupBy(F.lit("log").alias("sequence"), "turn").agg(
        F.ceil(F.count("*") / size).alias("groups")
    )
    global_timeline = Timeline(materialize(groups_per_round), ["sequence"], ["turn"])
    round_offsets = materialize(
        global_timeline.with_columns(
            {"first_group": global_timeline.sum_before(F.col("groups"))}
        )
    )

    round_timeline = Timeline(bundles, ["turn"], ["user_id"])
    indexed_bundles = skew_safe_join(
        round_timeline.with_columns({"place": round_timeline.index}),
        round_offsets,
        "turn",
        columns=["first_group"],
    )
    return indexed_bundles.select(
        *_BUNDLE_KEYS,
        (F.col("first_group") + F.floor(F.col("place") / size)).alias("group_num")
    )
