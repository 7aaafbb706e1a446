"""Align feed events with their labels.

The feed arrives in groups. A group's labels arrive one group later, as a list on the first row of
the next group, with one element per row in `row_id` order, lectures included. The list has no
join keys, so it is rejected entirely unless it matches its group exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.columns import ELAPSED, EXPLAINED, LABEL, LABEL_LIST, require_columns
from answercast.functions.formulas import is_question
from answercast.functions.text import integer_list_length, split_list_elements
from answercast.operators.skew import (
    with_join_hint,
    repartition_for_explode,
    repartition_by_row_count,
    skew_safe_join,
    make_membership_flagger,
    with_lead_columns,
)
from answercast.operators.timeline import Timeline
from answercast.session import run_concurrently, is_single_task_mode
from answercast.sources.scratch import materialize

OK, PENDING = "ok", "pending"

_EVENT_COLUMNS = (
    "row_id",
    "group_num",
    "timestamp_ms",
    "user_id",
    "content_id",
    "content_type_id",
    ELAPSED,
)
_LABELS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class AlignedFeed:
    """A feed with labels joined to their events.

    `questions` has one row per question, with a numeric explanation flag; its
    `answered_correctly` and `label_group_num` are null unless the group's label list is valid.
    `groups` has one row per group, with the validation `status` of its label list.
    """

    questions: DataFrame
    groups: DataFrame

    @property
    def labelled(self) -> DataFrame:
        """The questions with a non-null label."""
        return self.questions.filter(F.isnotnull(LABEL))

    @property
    def problems(self) -> DataFrame:
        """The groups whose labels are due but missing or invalid."""
        return self.groups.filter(~F.col("status").isin(OK, PENDING))


def align_labels(feed: DataFrame) -> AlignedFeed:
    """Join each question in `feed` to its label, and validate each group's label list."""
    require_columns(feed, [*_EVENT_COLUMNS, EXPLAINED, LABEL_LIST], "the feed")
    groups, events = run_concurrently(
        feed.sparkSession,
        lambda: _validate_label_lists(feed),
        lambda: _add_question_positions(feed),
    )
    join_keys = ["group_num", "position"]
    estimated_rows = 0 if is_single_task_mode() else 2 * feed.count()
    events, labels = (
        repartition_by_row_count(df, estimated_rows, *join_keys)
        for df in (events, _explode_label_lists(groups))
    )
    # Force a sort-merge join: the optimizer sizes the labels by their compressed text and would broadcast far too many rows.
    joined = materialize(
        events.join(labels.hint("merge"), join_keys, "left").drop("position")
    )

    # Validate values after the join, which determines the elements that belong to questions and must be 0 or 1.
    flag_bad_labels = make_membership_flagger(
        joined.filter(F.isnotnull("label_group_num") & F.isnull(LABEL)), "group_num"
    )
    has_bad_label = F.col("is_spoilt")
    masked_columns = {
        name: F.when(~has_bad_label, F.col(name)) for name in (LABEL, "label_group_num")
    }
    status = F.when(has_bad_label, "bad_label").otherwise(F.col("status"))
    return AlignedFeed(
        questions=flag_bad_labels(joined, "is_spoilt")
        .withColumns(masked_columns)
        .drop("is_spoilt"),
        groups=flag_bad_labels(groups.drop("labels"), "is_spoilt")
        .withColumn("status", status)
        .drop("is_spoilt"),
    )


def flag_returning_users(feed: AlignedFeed, known_users: DataFrame) -> DataFrame:
    """Flag, per group and user, whether the user already had state when the group arrived."""
    visits = feed.questions.groupBy("group_num", "user_id").agg(
        F.count("*").alias("question_count")
    )
    first_labelled_groups = feed.labelled.groupBy("user_id").agg(
        F.min("group_num").alias("first_labelled_group")
    )
    saved_users = known_users.select("user_id", F.lit(True).alias("is_saved"))
    users = materialize(first_labelled_groups.join(saved_users, "user_id", "full"))
    is_returning = F.coalesce(
        "is_saved", F.col("first_labelled_group") < F.col("group_num"), F.lit(False)
    )
    return skew_safe_join(visits, users, "user_id").select(
        *visits.columns, is_returning.alias("is_returning")
    )


def _validate_label_lists(feed: DataFrame) -> DataFrame:
    """Return each group with its raw label list and a validation status. Label values are checked later."""
    groups = feed.groupBy("group_num").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_question()).alias("question_count"),
        F.min("row_id").alias("row_id"),
    )
    # Join the lists rather than aggregating them, because an aggregate would copy a long list for every row.
    label_lists = feed.filter(F.isnotnull(LABEL_LIST)).select(
        "row_id", F.col(LABEL_LIST).alias("carried")
    )
    groups = groups.join(
        with_join_hint(
            label_lists.withColumn("length", integer_list_length(F.col("carried")))
        ),
        "row_id",
        "left",
    )
    lead_columns = {
        "label_group_num": "group_num",
        "labels": "carried",
        "label_count": "length",
    }
    groups = with_lead_columns(groups, "group_num", **lead_columns)
    label_count = F.col("label_count")
    status = (
        F.when(F.isnull("label_group_num"), PENDING)
        .when(F.isnull("labels"), "missing")
        .when(label_count.isNull(), "malformed")
        .when(label_count == 0, "empty")
        .when(label_count != F.col("row_count"), "wrong_length")
        .otherwise(OK)
    )
    return groups.drop("row_id", "carried", "length").withColumn("status", status)


def _add_question_positions(feed: DataFrame) -> DataFrame:
    """Return the question events, each with its `position` among all rows of its group."""
    events = feed.select(*_EVENT_COLUMNS, F.col(EXPLAINED).cast("double"))
    timeline = Timeline(events, ["group_num"], ["row_id"])
    return (
        timeline.with_columns({"position": timeline.index})
        .filter(is_question())
        .drop("content_type_id")
    )


def _explode_label_lists(groups: DataFrame) -> DataFrame:
    """Explode each well-formed label list into one row per element. Values other than 0 and 1 give a null label.

    Lists are first split into chunks and repartitioned, so a very large group is exploded across many tasks.
    """
    keys = "group_num", "label_group_num"
    chunks = F.regexp_extract_all(
        "labels", F.lit(f"(?:[^,]++,?+){{1,{_LABELS_PER_CHUNK}}}+"), 0
    )
    chunked = groups.filter(F.col("status") == OK).select(
        *keys, F.posexplode(chunks).alias("chunk", "text")
    )
    elements = repartition_for_explode(chunked, "group_num", "chunk").select(
        *keys,
        "chunk",
        F.posexplode(split_list_elements(F.col("text"))).alias("offset", "element"),
    )
    value = F.col("element").try_cast("int")
    position = F.col("chunk").cast("bigint") * _LABELS_PER_CHUNK + F.col("offset")
    return elements.select(
        *keys, position.alias("position"), F.when(value.isin(0, 1), value).alias(LABEL)
    )
