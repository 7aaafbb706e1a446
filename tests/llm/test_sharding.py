"""Test that extendible hashing keeps shards within the size limit and splits only oversized buckets."""

import random
from collections import Counter

import pytest

from answercast.llm import sharding
from tests.llm.corpora import documents, prose, collect_sorted_rows

MAX_SHARD_BYTES = 3000


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    duplicates = [(doc_id, "the same text again") for doc_id in range(400, 600)]
    edge_cases = [(None, "x"), (600, None), (601, "")]
    return (
        [(doc_id, prose(rng, rng.randint(1, 60))) for doc_id in range(400)]
        + duplicates
        + edge_cases
    )


def compute_shard_sizes(sharded_df):
    sizes = Counter()
    for row in sharded_df.collect():
        sizes[row.shard[1:]] += len((row.text or "").encode())
    return sizes


def test_only_oversized_buckets_are_split(spark, rows):
    docs_df = documents(spark, rows)
    directory = sharding.extend_directory(docs_df, MAX_SHARD_BYTES)
    sizes = compute_shard_sizes(sharding.assign_shards(docs_df, directory))
    assert sum(2 ** -len(prefix) for prefix in directory.prefixes) == 1
    assert len({len(prefix) for prefix in directory.prefixes}) > 1
    assert max(sizes.values()) <= MAX_SHARD_BYTES
    for prefix in directory.prefixes:
        assert (
            sum(size for other, size in sizes.items() if other.startswith(prefix[:-1]))
            > MAX_SHARD_BYTES
        )


def test_shards_match_sequential_insertion(spark, rows):
    docs_df = documents(spark, rows)
    buckets = {"": []}

    def insert(hash_bits, size, doc_id):
        prefix = next(prefix for prefix in buckets if hash_bits.startswith(prefix))
        buckets[prefix].append((hash_bits, size, doc_id))
        if sum(size for _, size, _ in buckets[prefix]) > MAX_SHARD_BYTES:
            buckets.update({prefix + "0": [], prefix + "1": []})
            for entry in buckets.pop(prefix):
                insert(*entry)

    for doc_id, text, doc_hash in docs_df.selectExpr(
        "doc_id", "text", "xxhash64(doc_id, coalesce(text, ''))"
    ).collect():
        insert(f"{doc_hash % 2**64:064b}", len((text or "").encode()), doc_id)
    sharded_df = sharding.assign_shards(
        docs_df, sharding.extend_directory(docs_df, MAX_SHARD_BYTES)
    ).select("doc_id", "shard")
    assert dict(sharded_df.collect()) == {
        doc_id: f"s{prefix}" for prefix in buckets for *_, doc_id in buckets[prefix]
    }


def test_incremental_extension_preserves_buckets_within_size_limit(spark, rows):
    before = sharding.extend_directory(documents(spark, rows[:350]), MAX_SHARD_BYTES)
    after = sharding.extend_directory(documents(spark, rows), MAX_SHARD_BYTES, before)
    assert after == sharding.extend_directory(
        documents(spark, reversed(rows)), MAX_SHARD_BYTES
    )
    assert set() < set(before.prefixes) & set(after.prefixes) < set(before.prefixes)


def test_oversized_hash_groups_get_dedicated_shards(spark, rows):
    docs_df = documents(
        spark, [*rows, (700, "é" * 100_000), *[(701, "repeated")] * 500]
    )
    sizes = compute_shard_sizes(
        sharding.assign_shards(
            docs_df, sharding.extend_directory(docs_df, MAX_SHARD_BYTES)
        )
    )
    assert sorted(size for size in sizes.values() if size > MAX_SHARD_BYTES) == [
        4000,
        200_000,
    ]


def test_writes_each_row_exactly_once(spark, rows, tmp_path):
    docs_df = documents(spark, rows)
    path = tmp_path / "shards"
    directory = sharding.extend_directory(docs_df, 8 * MAX_SHARD_BYTES)
    written_df = sharding.write_shards(
        docs_df.withColumn("shard", docs_df.doc_id), directory, str(path)
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        sharding.assign_shards(docs_df, directory)
    )
    assert len(list(path.glob("shard=*/*.parquet"))) == len(directory.prefixes)
    assert sharding.read_directory(spark, str(path)) == directory
    with pytest.raises(FileExistsError):
        sharding.write_shards(docs_df, directory, str(path))


def test_empty_table_has_one_empty_bucket(spark, tmp_path):
    docs_df = documents(spark, [])
    directory = sharding.extend_directory(docs_df)
    assert directory.prefixes == ("",)
    assert (
        sharding.write_shards(docs_df, directory, str(tmp_path / "shards")).count() == 0
    )
