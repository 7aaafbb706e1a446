"""Merge deliveries into stored tables exactly once. Shared by batch and streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.operators import uploads
from answercast.operators.feed import AlignedFeed, align_labels
from answercast.operators.skew import (
    fits_single_task,
    coalesce_if_single_task,
    skew_safe_join,
    deduplicate_hot_keys,
)
from answercast.operators.state import merge_state
from answercast.session import one_task
from answercast.settings import Settings
from answercast.sources import schemas
from answercast.sources.scratch import materialize
from answercast.sources.stored import (
    Append,
    BucketedTable,
    TableChanges,
    Overwrite,
    TableStore,
)

LABEL_PROBLEMS = "label_problems"
QUARANTINE = "quarantine"
REJECTED_EVENTS = "rejected_events"
PENDING_GROUP_TABLE = "pending_group"
ACCEPTED = "accepted"
REPEATED = "repeated"
LATE = "late"
DELIVERY_NUM_COL = "delivery_num"

_ACCEPTED_GROUPS_TABLE = "accepted_groups"
# Sentinel delivery numbers for the pending group and for events with no delivery number.
_PENDING, _UNNUMBERED = -2, -1


@dataclass(frozen=True)
class FeedDelivery:
    """A feed delivery, split into accepted and rejected events.

    Attributes:
        accepted: Events from new groups.
        rejected: Events at or below the group watermark, with `status` repeated or late. None if there are none.
        waiting: The previously pending group, which was awaiting its labels.
        feed: The accepted events and the previously pending group, with labels aligned.
        is_new: Predicate on `feed` that distinguishes new groups from the previously pending one.
        bookkeeping: Changes that mark the latest group as pending. They must be committed together
            with any changes derived from the delivery.
    """

    accepted: DataFrame
    rejected: DataFrame | None
    waiting: DataFrame
    feed: AlignedFeed
    is_new: Column
    bookkeeping: TableChanges


@contextmanager
def receiving(tables: TableStore, events: DataFrame) -> Iterator[FeedDelivery]:
    """Ingest deliveries of complete groups in `delivery_num` order, nulls first.

    A group is accepted if its number exceeds the watermark, the highest group number in earlier deliveries.
    If the events and the pending group fit in a single task, the `with` block runs under `one_task`.
    """
    group_num = F.col("group_num")
    delivery_num = F.coalesce(DELIVERY_NUM_COL, F.lit(_UNNUMBERED))
    if DELIVERY_NUM_COL not in events.columns:
        events = events.withColumn(DELIVERY_NUM_COL, F.lit(None).cast("int"))
    if (pending := tables.read(PENDING_GROUP_TABLE)) is None:
        pending = events.select(*schemas.FEED_SCHEMA.names).limit(0)
    all_events = events.select(
        *schemas.FEED_SCHEMA.names, DELIVERY_NUM_COL
    ).unionByName(pending.withColumn(DELIVERY_NUM_COL, F.lit(_PENDING)))
    delivery_stats = sorted(
        all_events.groupBy(delivery_num)
        .agg(F.min(group_num), F.max(group_num), F.count("*"))
        .collect()
    )

    watermarks = {}
    latest_group = None
    is_new = F.lit(True)
    for delivery, min_group, max_group, _ in delivery_stats:
        if delivery == _PENDING:
            is_new = group_num > max_group
        if latest_group is not None and min_group <= latest_group:
            watermarks[delivery] = latest_group
        latest_group = (
            max_group if latest_group is None else max(latest_group, max_group)
        )
    is_accepted = F.lit(True)
    if watermarks:
        watermark = F.try_element_at(
            F.create_map(*map(F.lit, chain(*watermarks.items()))), delivery_num
        )
        is_accepted = watermark.isNull() | (group_num > watermark)

    with one_task(
        fits_single_task(
            tables.spark, sum(row_count for *_, row_count in delivery_stats)
        )
    ):
        events, all_events = coalesce_if_single_task(events), coalesce_if_single_task(
            all_events
        )
        accepted = events.filter(is_accepted)
        feed_events = all_events.filter(is_accepted).drop(DELIVERY_NUM_COL)
        rejected = (
            _with_rejection_status(tables, events.filter(~is_accepted), accepted)
            if watermarks
            else None
        )
        feed = align_labels(feed_events)
        bookkeeping = {
            PENDING_GROUP_TABLE: Overwrite(
                feed_events.filter(group_num == F.lit(latest_group))
            ),
            _ACCEPTED_GROUPS_TABLE: Append(accepted.select(group_num).distinct()),
            LABEL_PROBLEMS: Append(feed.problems),
        }
        yield FeedDelivery(accepted, rejected, pending, feed, is_new, bookkeeping)


def apply_feed_incrementally(
    tables: TableStore,
    feed: DataFrame,
    derive_changes: Callable[[AlignedFeed], TableChanges],
) -> None:
    """Apply the changes that `derive_changes` returns for the unprocessed labels in `feed`.

    `feed` may hold only new groups or the full feed to date, so duplicates are expected. A late-arriving
    group that was never processed is recorded once in `rejected_events`.
    """

    def build_changes() -> TableChanges:
        with receiving(tables, feed) as delivery:
            changes = delivery.bookkeeping | derive_changes(delivery.feed)
        if delivery.rejected is not None:
            late_events = delivery.rejected.filter(F.col("status") == LATE)
            reported_events = tables.read(REJECTED_EVENTS)
            changes[REJECTED_EVENTS] = Append(
                late_events
                if reported_events is None
                else late_events.subtract(reported_events)
            )
        return changes

    tables.apply_once(
        f"events-{compute_fingerprint(feed.select('row_id', 'group_num'))}",
        build_changes,
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a content hash that identifies a delivery, independent of row order."""
    row_count, digest = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
    ).first()
    return f"{row_count}-{int(digest or 0) % 2**64:016x}"


def upsert_state(
    table: BucketedTable, updates: DataFrame, settings: Settings
) -> TableChanges:
    """Merge state from newer answers into the stored state, rewriting only the affected users' buckets."""
    return table.merge(materialize(updates), partial(merge_state, settings=settings))


def open_log_table(
    tables: TableStore, load_initial_events: Callable[[], DataFrame] | None = None
) -> BucketedTable:
    """Open the log table, optionally seeding it from `load_initial_events`.

    The table holds one row per event, with its source `line_id`.
    Event ids increase with arrival order, so a delivery of new events touches few buckets.
    """
    log = BucketedTable(
        tables, "log", "row_id", bucket_bytes=16 << 20, run_length=1 << 16
    )

    def create_initial_table() -> TableChanges:
        events = load_initial_events()
        partially_deduplicated, _ = deduplicate_hot_keys(events, "row_id")
        unversioned = partially_deduplicated.select(
            F.lit(None).cast("bigint").alias("line_id"), "*"
        )
        return log.create(unversioned, events.count(), distinct=True)

    if load_initial_events:
        tables.apply_once("first-log", create_initial_table)
    return log


def merge_uploads(log: BucketedTable, lines: DataFrame) -> str:
    """Apply `upsert_lines` unless these lines were already merged, and return their idempotency key."""
    idempotency_key = f"lines-{compute_fingerprint(lines.select('line_id'))}"
    log.tables.apply_once(idempotency_key, lambda: upsert_lines(log, lines))
    return idempotency_key


def upsert_lines(log: BucketedTable, lines: DataFrame) -> TableChanges:
    """Upsert uploaded lines into the log table, keeping each event's latest version regardless of processing order."""
    parsed_lines = uploads.parse_and_materialize(lines)
    events = uploads.get_valid_events(parsed_lines)
    if (stored_events := log.read()) is not None:
        # A stored version takes precedence only if its `line_id` is higher, so the scan can skip most of the log.
        min_line_id = events.agg(F.min("line_id")).first()[0]
        incoming_ids = events.select("row_id").distinct()
        conflicting_events = stored_events.filter(
            F.col("line_id") > F.lit(min_line_id)
        ).join(incoming_ids, "row_id", "left_semi")
        events = events.unionByName(conflicting_events)
    return log.upsert(materialize(uploads.deduplicate_events(events))) | {
        QUARANTINE: Append(uploads.rejected(parsed_lines))
    }


def _with_rejection_status(
    tables: TableStore, rejected: DataFrame, accepted: DataFrame
) -> DataFrame:
    accepted_groups = accepted.select("group_num").distinct()
    if (stored_groups := tables.read(_ACCEPTED_GROUPS_TABLE)) is not None:
        accepted_groups = accepted_groups.union(stored_groups)
    duplicate_groups = accepted_groups.join(
        rejected.select("group_num").distinct(), "group_num", "left_semi"
    )
    flagged_events = skew_safe_join(
        rejected,
        materialize(duplicate_groups.withColumn("status", F.lit(REPEATED))),
        "group_num",
    )
    return flagged_events.select(
        *rejected.columns, F.coalesce("status", F.lit(LATE)).alias("status")
    )
