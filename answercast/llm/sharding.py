"""Size-bounded sharding using extendible hashing.

A bucket contains the documents whose key hash starts with the bucket's bit prefix. A bucket is split
on its next bit only when it exceeds the byte limit. As a corpus grows, its directory is extended, and
documents in buckets that were not split keep their shard assignment.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.llm.documents import text_or_empty
from answercast.llm.staging import store
from answercast.sources import files

SHARD_BYTES = 16 << 20
# The directory has one entry per shard. Nothing else is collected to the driver or sent to tasks.
MAX_DIRECTORY_ENTRIES = 1 << 24

_HASH_BITS = 62
# Extra histogram bits per pass beyond what a uniform split needs. This almost always avoids another pass.
_SPARE_BITS = 2
_DIRECTORY_FOLDER = "_directory/buckets"


@dataclass(frozen=True)
class ShardDirectory:
    """The bit prefixes of all buckets, in ascending order. Every hash matches exactly one prefix."""

    prefixes: Sequence[str] = ("",)

    def shard_of(self, docs: DataFrame) -> Column:
        """Return each document's shard name: `s` followed by its bucket prefix."""
        return F.concat(
            F.lit("s"),
            _lookup_by_prefix(
                self.prefixes, pa.array(self.prefixes), "string", _key_hash(docs)
            ),
        )


def extend_directory(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    directory: ShardDirectory = ShardDirectory(),
) -> ShardDirectory:
    """Split the buckets of `directory` until none contains more than `max_bytes` of UTF-8 text.

    The shard key is `doc_id` plus text, so duplicate texts and large sources do not cause skew. Null texts
    count as zero bytes, null ids are hashed normally, and empty input causes no splits. A single text, or rows
    with identical id and text, cannot be split: if they exceed the limit, they get a bucket with no other text.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = docs.select(
        _key_hash(docs).alias("hash"),
        F.octet_length(text_or_empty(docs)).alias("n_bytes"),
    )
    sizes = store(sizes.filter(F.col("n_bytes") > 0))
    buckets = dict.fromkeys(directory.prefixes, 0)
    while True:
        histogram = _BucketSizeHistogram(sizes, buckets)
        buckets = dict(
            entry
            for prefix, bits in buckets.items()
            for entry in histogram.split(prefix, bits, max_bytes)
        )
        if not any(buckets.values()):
            return ShardDirectory(tuple(buckets))


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add a `shard` column to `docs`, replacing any existing column of that name."""
    return docs.withColumn("shard", directory.shard_of(docs))


def write_shards(docs: DataFrame, directory: ShardDirectory, path: str) -> DataFrame:
    """Publish the directory and one Parquet file per non-empty shard to a new folder, and read the shards back.

    The partition column `shard` replaces any column of that name in `docs`.
    """
    # Partition by shard index: hash partitioning would give some tasks several shards and others none.
    indexed = docs.withColumn(
        "shard", _prefix_index(directory.prefixes, _key_hash(docs))
    )
    repartitioned = indexed.repartitionById(len(directory.prefixes), "shard")
    spark = docs.sparkSession
    assigned = assign_shards(repartitioned, directory)
    with files.publishing(spark, path) as staging_path:
        assigned.sortWithinPartitions("shard", "doc_id").write.partitionBy(
            "shard"
        ).parquet(staging_path, compression="zstd")
        buckets = spark.createDataFrame(pa.table({"prefix": directory.prefixes}))
        buckets.write.parquet(f"{staging_path}/{_DIRECTORY_FOLDER}")
    return spark.read.schema(assigned.schema).parquet(path)


def read_directory(spark: SparkSession, path: str) -> ShardDirectory:
    """Read the shard directory that `write_shards` saved under `path`."""
    buckets = spark.read.parquet(f"{path}/{_DIRECTORY_FOLDER}").toArrow()
    return ShardDirectory(tuple(sorted(buckets["prefix"].to_pylist())))


class _BucketSizeHistogram:
    """Single-pass histogram of bucket sizes in bytes. `buckets` maps each prefix to the extra bits to bin by."""

    def __init__(self, sizes: DataFrame, buckets: dict[str, int]):
        if sum(1 << bits for bits in buckets.values()) > MAX_DIRECTORY_ENTRIES:
            raise ValueError(
                f"the directory would exceed {MAX_DIRECTORY_ENTRIES:,} entries; raise max_bytes"
            )
        bin_prefixes = [
            bin_prefix
            for prefix, bits in buckets.items()
            for bin_prefix in _extend_prefix(prefix, bits)
        ]
        bin_index = _prefix_index(bin_prefixes, F.col("hash"))
        aggregates = (
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        bin_stats = (
            sizes.groupBy(bin_index.alias("cell"))
            .agg(*aggregates)
            .toArrow()
            .sort_by("cell")
        )
        self._lowest = bin_stats["lowest"].to_numpy()
        self._highest = bin_stats["highest"].to_numpy()
        self._bytes = bin_stats["n_bytes"].to_numpy()

    def split(
        self, prefix: str, measured_bits: int, max_bytes: int
    ) -> Iterator[tuple[str, int]]:
        """Yield the buckets that replace `prefix`, each with the extra bits to measure next pass (0 if final)."""
        min_hash = _min_hash_for_prefix(prefix)
        start, stop = self._lowest.searchsorted(
            [min_hash, min_hash + (1 << _HASH_BITS - len(prefix))]
        )
        n_bytes = self._bytes[start:stop].sum()
        if n_bytes <= max_bytes or self._lowest[start] == self._highest[stop - 1]:
            yield prefix, 0
        elif measured_bits:
            for child_prefix in _extend_prefix(prefix, 1):
                yield from self.split(child_prefix, measured_bits - 1, max_bytes)
        else:
            yield prefix, min(
                math.ceil(math.log2(n_bytes / max_bytes)) + _SPARE_BITS,
                _HASH_BITS - len(prefix),
            )


def _key_hash(docs: DataFrame) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(docs["doc_id"].cast("long"), text_or_empty(docs)), 64 - _HASH_BITS
    )


def _min_hash_for_prefix(prefix: str) -> int:
    return int(prefix.ljust(_HASH_BITS, "0"), 2)


def _extend_prefix(prefix: str, bits: int) -> list[str]:
    return (
        [f"{prefix}{suffix:0{bits}b}" for suffix in range(1 << bits)]
        if bits
        else [prefix]
    )


def _prefix_index(prefixes: Sequence[str], key_hash: Column) -> Column:
    return _lookup_by_prefix(
        prefixes, pa.array(np.arange(len(prefixes), dtype=np.int32)), "int", key_hash
    )


def _lookup_by_prefix(
    prefixes: Sequence[str], values: pa.Array, data_type: str, key_hash: Column
) -> Column:
    """Look up the value for the prefix matching each hash. Binary search avoids a dense, full-depth lookup table."""
    lower_bounds = np.array([_min_hash_for_prefix(prefix) for prefix in prefixes])

    def lookup_values(hashes: pa.Array) -> pa.Array:
        return values.take(lower_bounds.searchsorted(hashes.to_numpy(), "right") - 1)

    return F.arrow_udf(lookup_values, data_type)(key_hash)
