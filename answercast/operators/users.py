"""Per-user reports on the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.functions.formulas import is_question, smoothed_accuracy
from answercast.operators import items
from answercast.operators.skew import (
    repartition_by_row_count,
    skew_safe_join,
    split_into_segments,
    with_lead_columns,
)
from answercast.operators.timeline import Timeline
from answercast.session import run_concurrently
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.scratch import materialize


def summarise_user_activity(log: DataFrame) -> DataFrame:
    """Count each user's answers, correct answers, distinct questions and lectures."""
    return log.groupBy("user_id").agg(
        F.count_if(is_question()).alias("answered"),
        F.sum(F.when(is_question(), F.col(LABEL)).otherwise(0)).alias("correct"),
        F.count_distinct(F.when(is_question(), F.col("content_id"))).alias(
            "distinct_questions"
        ),
        F.count_if(~is_question()).alias("lectures"),
        F.max("timestamp_ms").alias("last_timestamp_ms"),
    )


def build_tag_profile(
    answers: DataFrame,
    question_counts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each user's smoothed accuracy and mean adjusted score per tag in `question_counts`.

    Answers are pre-aggregated by user and question, so the tag join fans out per user rather than per answer.
    Partitions are sized by answer count and hold either whole users or a range of a skewed user's questions.
    """
    answered = F.col("answered")
    correct = F.col(LABEL)
    question_stats = question_counts.withColumn(
        "question_accuracy", smoothed_accuracy(correct, answered, settings)
    )
    question_tags = materialize(
        items.explode_tags(question_stats).select(
            "content_id", "tag", "question_accuracy"
        )
    )
    segments = split_into_segments(
        answers.select("user_id", "content_id", LABEL),
        ["user_id"],
        ["content_id", LABEL],
    )
    repartitioned = repartition_by_row_count(
        segments.rows, segments.row_count, *segments.identity
    )
    tagged_counts = skew_safe_join(
        items.count_answers(repartitioned, *segments.identity, "content_id"),
        question_tags,
        "content_id",
        "inner",
    )
    measures = {
        "answered": answered,
        LABEL: correct,
        "expected": answered * F.col("question_accuracy"),
    }
    segment_totals = tagged_counts.groupBy(*segments.identity, "tag").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    if segments.of_split_keys is not None:
        segment_totals = repartition_by_row_count(
            segment_totals, segments.row_count, "user_id", "tag"
        )
    expected = F.sum("expected")
    return segment_totals.groupBy("user_id", "tag").agg(
        F.sum(answered).alias("answered"),
        F.sum(correct).alias("correct"),
        smoothed_accuracy(F.sum(correct), F.sum(answered), settings).alias("accuracy"),
        ((F.sum(correct) - expected) / F.sum(answered) + 1).alias("avg_score"),
    )


def audit_arrival_order(log: DataFrame) -> DataFrame:
    """Check each user's events for duplicates, out-of-order arrival and interleaving with other users' events."""
    events = materialize(
        log.groupBy("row_id", "user_id", "timestamp_ms").agg(
            F.count("*").alias("copies")
        )
    )
    lateness, contiguity = run_concurrently(
        log.sparkSession,
        lambda: _compute_lateness(events),
        lambda: _check_contiguity(events),
    )
    return lateness.join(contiguity, "user_id")


def _compute_lateness(events: DataFrame) -> DataFrame:
    timeline = Timeline(events, ["user_id"], ["row_id"])
    event_time = F.col("timestamp_ms")
    with_lateness = timeline.with_columns(
        {"lateness": F.greatest(timeline.max_before(event_time) - event_time, F.lit(0))}
    )
    return with_lateness.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("lateness") > 0).alias("late_events"),
        F.max("lateness").alias("max_lateness_ms"),
    )


def _check_contiguity(events: DataFrame) -> DataFrame:
    """Check whether each user's events form a single contiguous run in `row_id` order."""
    with_next_user = with_lead_columns(
        events.select("row_id", "user_id"), "row_id", next_user="user_id"
    )
    run_count = F.count_if(~F.col("next_user").eqNullSafe(F.col("user_id")))
    return with_next_user.groupBy("user_id").agg(
        (run_count == 1).alias("is_contiguous")
    )
