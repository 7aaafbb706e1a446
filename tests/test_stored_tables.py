"""Tests for incrementally updated tables: file rewrites, non-Spark readers and crash recovery."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from answercast.sources.stored import Append, BucketedTable, Overwrite, TableStore
from tests.tables import collect_sorted_rows, stopping_before_move, table


def make_key_step_df(spark, keys, step):
    return table(spark, "key long, step int", [(key, step) for key in keys]).coalesce(1)


def read_table_without_spark(directory):
    """Return sorted (key, step) rows using PyArrow, independently of Spark and this library."""
    return sorted(
        (row["key"], row["step"]) for row in pq.read_table(directory).to_pylist()
    )


def list_data_files(directory):
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}


def test_upserts_match_dict_updates_across_rebucketing(spark, tmp_path):
    expected, bucket_counts = {}, []
    for step, keys in enumerate(
        [range(50), [1, 2], [], [2, -9, 2**40], range(2, 3000), [4]]
    ):
        bucketed = BucketedTable(
            TableStore(spark, tmp_path), "numbers", "key", bucket_bytes=20_000
        )
        bucketed.tables.apply_once(
            f"step {step}/a*",
            partial(bucketed.upsert, make_key_step_df(spark, keys, step)),
        )
        TableStore(spark, tmp_path).apply_once(
            f"step {step}/a*", lambda: pytest.fail("applied twice")
        )
        expected |= dict.fromkeys(keys, step)
        assert (
            collect_sorted_rows(bucketed.read())
            == read_table_without_spark(tmp_path / "numbers")
            == sorted(expected.items())
        )
        bucket_counts.append(len(list(tmp_path.glob("numbers/bucket=*"))))
    assert bucket_counts == [1, 1, 1, 1, 8, 8]


def test_lookup_and_upsert_use_partition_pruning(spark, tmp_path, capsys):
    bucketed = BucketedTable(
        TableStore(spark, tmp_path), "numbers", "key", bucket_bytes=10_000
    )
    bucketed.tables.apply_once(
        "start", partial(bucketed.create, make_key_step_df(spark, range(5000), 0))
    )
    files_before = list_data_files(tmp_path / "numbers")
    updates_df = make_key_step_df(spark, [7], 1)
    for df in (
        bucketed.rows_for(updates_df),
        bucketed.upsert(updates_df)["numbers"].rows,
    ):
        df.explain("formatted")
        assert any(
            "PartitionFilters" in line and "bucket" in line
            for line in capsys.readouterr().out.splitlines()
        )

    bucketed.tables.apply_once("change", partial(bucketed.upsert, updates_df))
    files_after = list_data_files(tmp_path / "numbers")
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        32,
        32,
        1,
    )
    assert collect_sorted_rows(
        bucketed.rows_for(make_key_step_df(spark, [7, 7, 4999, -1], 9))
    ) == [(7, 1), (4999, 0)]
    assert bucketed.rows_for(updates_df.limit(0)).isEmpty()


def test_sequential_keys_rewrite_few_buckets(spark, tmp_path):
    bucketed = BucketedTable(
        TableStore(spark, tmp_path),
        "numbers",
        "key",
        bucket_bytes=10_000,
        run_length=500,
    )
    bucketed.tables.apply_once(
        "start", partial(bucketed.create, make_key_step_df(spark, range(5000), 0))
    )
    files_before = list_data_files(tmp_path / "numbers")
    bucketed.tables.apply_once(
        "new", partial(bucketed.upsert, make_key_step_df(spark, range(5000, 5400), 1))
    )
    assert (
        len(files_before) > 5
        and len(list_data_files(tmp_path / "numbers") - files_before) == 1
    )


def test_batch_interrupted_at_any_rename_is_applied_exactly_once(spark, tmp_path):
    def apply_batch(step):
        store = TableStore(spark, tmp_path)
        batch_df = make_key_step_df(spark, range(4), 1)

        def sum_by_key(existing_df, updates_df):
            return (
                existing_df.union(updates_df)
                .groupBy("key")
                .agg(F.sum("step").cast("int").alias("step"))
            )

        def build_changes():
            totals_changes = BucketedTable(store, "totals", "key").merge(
                batch_df, sum_by_key
            )
            return totals_changes | {
                "all": Append(make_key_step_df(spark, [0], step)),
                "last": Overwrite(make_key_step_df(spark, [0], step)),
            }

        store.apply_once(f"step-{step}", build_changes)

    apply_batch(0)
    for step in count(1):
        try:
            with stopping_before_move(spared=step - 1):
                apply_batch(step)
            break
        except InterruptedError:
            apply_batch(step)
    assert step > 6
    assert read_table_without_spark(tmp_path / "totals") == [
        (key, step + 1) for key in range(4)
    ]
    assert read_table_without_spark(tmp_path / "all") == [
        (0, applied_step) for applied_step in range(step + 1)
    ]
    assert read_table_without_spark(tmp_path / "last") == [(0, step)]


def test_run_deletes_only_its_own_files(spark, tmp_path):
    TableStore(spark, tmp_path).apply_once(
        "earlier", lambda: {"last": Overwrite(make_key_step_df(spark, [0], 0))}
    )
    store = TableStore(spark, tmp_path)
    for step in 1, 2, 3:
        store.apply_once(
            f"step-{step}",
            partial(dict, last=Overwrite(make_key_step_df(spark, [0], step))),
        )
    assert {str(path.parent) for path in list_data_files(tmp_path)} == {
        "last",
        "_applied/step-1/replaced/last",
    }
    assert read_table_without_spark(tmp_path / "_applied/step-1/replaced/last") == [
        (0, 0)
    ]

    (tmp_path / "last" / "notes.txt").write_text("someone else's")
    store.apply_once(
        "step-4", lambda: {"last": Overwrite(make_key_step_df(spark, [0], 4))}
    )
    assert (tmp_path / "_applied/step-4/replaced/last/notes.txt").exists()


def test_each_batch_appends_independently_readable_partition(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert store.read("all") is None
    for step, (label, keys) in enumerate({"a": [1, 2], "b/*": [3], "c": []}.items()):
        store.apply_once(
            label, partial(dict, all=Append(make_key_step_df(spark, keys, step)))
        )
    assert store.labels_in("all") == ["a", "b/*", "c"]
    assert collect_sorted_rows(store.read("all", ["b/*", "c"])) == [(3, 1)]
    assert (
        collect_sorted_rows(store.read("all"))
        == read_table_without_spark(tmp_path / "all")
        == [(1, 0), (2, 0), (3, 1)]
    )


def test_create_deduplicates_within_buckets(spark, tmp_path, capsys):
    bucketed = BucketedTable(
        TableStore(spark, tmp_path), "numbers", "key", bucket_bytes=16 << 20
    )
    deduplicated_df = bucketed.create(
        make_key_step_df(spark, [*range(50)] * 2, 0), 10_000_000, distinct=True
    )["numbers"].rows
    deduplicated_df.explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert collect_sorted_rows(deduplicated_df, "key") == [(key,) for key in range(50)]


def test_upsert_uses_single_shuffle(spark, tmp_path, capsys):
    bucketed = BucketedTable(TableStore(spark, tmp_path), "numbers", "key")
    bucketed.tables.apply_once(
        "first", partial(bucketed.create, make_key_step_df(spark, range(3), 0))
    )
    upserted_df = bucketed.upsert(make_key_step_df(spark, [2, 3], 1))["numbers"].rows
    upserted_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(upserted_df, "key", "step") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]
