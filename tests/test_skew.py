"""Tests that skew handling distributes hot keys across partitions without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.operators import feed, items, skew, users
from answercast.operators.skew import (
    BROADCAST_ROWS_OPTION,
    SEGMENT_COL,
    SEGMENT_ROWS_OPTION,
)
from answercast.operators.timeline import Timeline, get_latest_rows
from tests.tables import make_feed_df, collect_sorted_rows, session_options, table

SCHEMA = "key bigint, time bigint, value int, counts boolean"


@pytest.fixture(scope="module")
def events():
    """Return skewed events. Hot key 0 has a null time, many duplicates, and a long run of rows with `counts` false."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2]),
            time,
            rng.choice([None, *range(9)]),
            not 300 < time < 600 and time % 3 > 0,
        )
        for time in range(1400)
    ]
    return [
        *rows,
        (0, None, 4, True),
        (3, 5, None, False),
        *[(0, 10**6, 2, True)] * 500,
        (0, 10**7, 1, True),
    ]


def compute_brute_force_result(events, include_all_rows):
    expected = []
    for key in {row[0] for row in events}:
        sorted_rows = sorted(
            (row for row in events if row[0] == key),
            key=lambda row: -1 if row[1] is None else row[1],
        )
        for index, row in enumerate(sorted_rows):
            history = [
                value
                for _, _, value, is_included in sorted_rows[:index]
                if is_included or include_all_rows
            ]
            non_null_history = [value for value in history if value is not None]
            lag = history[-3] if len(history) >= 3 else None
            recent = tuple(history[-5:])
            aggregates = sum(non_null_history), max(non_null_history, default=None)
            expected.append(
                (
                    *row,
                    index,
                    len(sorted_rows) - index,
                    *aggregates,
                    lag,
                    sum(filter(None, recent)),
                    recent,
                )
            )
    return Counter(expected)


@pytest.mark.parametrize(
    ("segment_rows", "steps_over_all"),
    [(10_000, True), (100, False), (20, True), (1, False)],
)
def test_timeline_matches_brute_force(spark, events, segment_rows, steps_over_all):
    value = F.col("value")
    timeline = Timeline(
        table(spark, SCHEMA, events),
        ["key"],
        ["time"],
        None if steps_over_all else F.col("counts"),
    )
    columns = {
        "index": timeline.index,
        "countdown": timeline.countdown,
        "total": timeline.sum_before(value),
        "highest": timeline.max_before(value),
        "lagged": timeline.lag(value, 3),
        "recent_total": timeline.recent_sum(value, 5),
        "recent": timeline.recent_rows({"value": value}, 5)["value"],
    }
    with session_options(spark, {SEGMENT_ROWS_OPTION: segment_rows}):
        rows = timeline.with_columns(columns).collect()
    assert Counter(
        (*row[:-1], tuple(row.recent)) for row in rows
    ) == compute_brute_force_result(events, steps_over_all)


@pytest.mark.parametrize(
    "hot_time",
    ["id", "cast(pow(1.0005, id) as bigint)", "7"],
    ids=["even", "bunched", "copies"],
)
def test_hot_key_segment_size_is_bounded(spark, hot_time):
    columns = (
        "if(id < 20000, -1, id % 500) AS key",
        f"if(id < 20000, {hot_time}, id) AS time",
    )
    df = spark.range(60_000).selectExpr(*columns)
    with session_options(spark, {SEGMENT_ROWS_OPTION: 1000}):
        segments = skew.split_into_segments(df, ["key"], ["time"])
    segment_sizes = segments.rows.groupBy("key", SEGMENT_COL).count().collect()
    assert sum(row["count"] for row in segment_sizes) == 60_000
    assert max(row["count"] for row in segment_sizes) < 3000
    assert len([row for row in segment_sizes if row.key >= 0]) == 500
    assert collect_sorted_rows(segments.of_split_keys.select("key").distinct()) == [
        (-1,)
    ]


def test_segment_count_stays_near_max_segments(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 10)
    with session_options(spark, {SEGMENT_ROWS_OPTION: 100}):
        segments = skew.split_into_segments(
            spark.range(50_000).withColumn("key", F.lit(1)), ["key"], ["id"]
        )
    assert 7 <= segments.rows.select(SEGMENT_COL).distinct().count() <= 14


@pytest.mark.parametrize("count", [0, 1, 3, 500])
def test_lead_columns_cross_range_boundaries(spark, count):
    numbers = sorted(random.Random(2).sample(range(-(2**60), 2**60), count))
    with session_options(spark, {SEGMENT_ROWS_OPTION: 7}):
        with_lead_df = skew.with_lead_columns(
            table(spark, "number bigint", zip(numbers)), "number", following="number"
        )
    assert collect_sorted_rows(with_lead_df) == list(
        zip(numbers, [*numbers[1:], None], strict=False)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_with_lookup_above_broadcast_threshold(spark, how):
    keys = [7] * 300 + [99] * 300 + [None] * 100 + list(range(40))
    events_df = table(spark, "number int, key int", enumerate(keys))
    lookup_df = table(
        spark, "key int, name string", [(key, str(key)) for key in range(20)]
    )
    with session_options(spark, {SEGMENT_ROWS_OPTION: 50, BROADCAST_ROWS_OPTION: 5}):
        joined_df = skew.skew_safe_join(events_df, lookup_df, "key", how)
    assert collect_sorted_rows(
        joined_df, "number", "key", "name"
    ) == collect_sorted_rows(
        events_df.join(lookup_df, "key", how), "number", "key", "name"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_key_with_many_lookup_rows_is_salted_instead_of_broadcast(
    spark, how, capsys
):
    events_df = table(
        spark, "number int, key int", enumerate([1] * 400 + [2] * 300 + [3, 4, None])
    )
    lookup_df = table(
        spark, "key int, name int", [(3, 0), *((1, name) for name in range(12))]
    )
    with session_options(spark, {SEGMENT_ROWS_OPTION: 50, BROADCAST_ROWS_OPTION: 5}):
        joined_df = skew.skew_safe_join(events_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        events_df.join(lookup_df, "key", how).collect()
    )
    joined_df.explain()
    assert "explode" in capsys.readouterr().out


@pytest.mark.parametrize("members", [0, 3, 250])
def test_membership_flagger_with_varying_set_sizes(spark, members):
    flagged_df = skew.make_membership_flagger(spark.range(members), "id")(
        spark.range(300), "is_member"
    )
    assert collect_sorted_rows(flagged_df) == [
        (row_id, row_id < members) for row_id in range(300)
    ]


@pytest.mark.parametrize(
    ("count", "kept"), [(2, 2), (1100, 1100), (0, 1200), (None, 1200)]
)
def test_get_latest_rows_with_varying_limits(spark, count, kept):
    df = spark.range(1201).selectExpr("id DIV 1200 AS key", "id AS time")
    with session_options(spark, {SEGMENT_ROWS_OPTION: 100}):
        actual = collect_sorted_rows(
            get_latest_rows(df, ["key"], ["time"], count, "place"), "time", "place"
        )
    assert actual == [
        *((time, 1200 - time) for time in range(1200 - kept, 1200)),
        (1200, 1),
    ]


def test_recent_rows_partition_size_is_bounded(spark):
    timeline = Timeline(
        spark.range(20_000).withColumn("key", F.col("id") % 2000), ["key"], ["id"]
    )
    columns = {"recent": F.size(timeline.recent_rows({"id": F.col("id")}, 15))}
    with session_options(spark, {SEGMENT_ROWS_OPTION: 100}):
        rows = collect_sorted_rows(
            timeline.with_columns(columns).select(
                "id", "recent", F.spark_partition_id()
            )
        )
    assert [recent_count for _, recent_count, _ in rows] == [
        row_id // 2000 for row_id in range(20_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 2000


def test_tag_profile_partition_size_is_bounded(spark):
    user_id_expr = (
        F.when(F.col("id") % 4 > 0, F.col("id")).otherwise(-1).alias("user_id")
    )
    answers_df = spark.range(30_000).select(
        user_id_expr, (F.col("id") % 999).alias("content_id"), F.lit(1).alias(LABEL)
    )
    questions_df = table(
        spark,
        "content_id bigint, part_num int, tags string",
        [(n, 1, "7") for n in range(999)],
    )
    with session_options(spark, {SEGMENT_ROWS_OPTION: 100}):
        profile_df = users.build_tag_profile(
            answers_df, items.question_counts(answers_df, questions_df)
        )
        rows = collect_sorted_rows(
            profile_df.select("user_id", "answered", F.spark_partition_id())
        )
    assert [answered for _, answered, _ in rows] == [7500] + [1] * 22_500
    assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 2000


def test_running_total_partition_size_is_bounded(spark):
    timeline = Timeline(
        spark.range(40_000).withColumn("key", F.col("id") % 4000), ["key"], ["id"]
    )
    columns = {"earlier": timeline.index}
    with session_options(spark, {SEGMENT_ROWS_OPTION: 100}):
        rows = collect_sorted_rows(
            timeline.with_columns(columns).select(
                "id", "earlier", F.spark_partition_id()
            )
        )
    assert [preceding_count for _, preceding_count, _ in rows] == [
        row_id // 4000 for row_id in range(40_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 3000


def test_label_alignment_partition_size_is_bounded(spark):
    events = [
        (row_id, row_id // 20, row_id, 0, None if row_id % 20 else str([0, 1] * 10))
        for row_id in range(12_000)
    ]
    with session_options(spark, {SEGMENT_ROWS_OPTION: 60}):
        labelled_df = feed.align_labels(make_feed_df(spark, events)).labelled
    rows = collect_sorted_rows(labelled_df.select("row_id", LABEL, F.input_file_name()))
    assert [label for _, label, _ in rows] == [0, 1] * 5990
    assert max(Counter(file_name for *_, file_name in rows).values()) <= 750
