"""Helpers for materializing intermediate tables and joining a corpus to them while shuffling minimal text."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.operators.skew import BROADCAST_ROWS_OPTION, DEFAULT_BROADCAST_ROWS
from answercast.session import with_options
from answercast.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size of the bitmap filter in 64-bit words, which also bounds the number of rows broadcast.
_FILTER_WORDS = 1 << 18
# A Bloom filter is broadcast as blocks of 64-bit words, 16 MB at most.
_BLOCK_WORDS, _MAX_BLOCKS = 1 << 8, 7800
_KEYS_PER_WORD = 4


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage, and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_OPTION)
    conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_OPTION, previous_value)


def store_text(df: DataFrame) -> DataFrame:
    """Like `store`, but with zstd compression, which pays off for tables containing most of a corpus's text."""
    with with_options(df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}):
        return store(df)


def store_and_drop_intermediates(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build())


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` before a join with `keys_df`, using a fixed-size broadcast bitmap.

    Every row whose `key` is in `keys_df` is kept. False positives are possible and increase with the number of keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 6).bitwiseAND(_FILTER_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Like `bitmap_prefilter`, but with a Bloom filter sized for `expected_keys`, even millions. `key` must be a 64-bit hash."""
    n_blocks = min(expected_keys // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1, _MAX_BLOCKS)
    word_index = F.shiftright(
        F.shiftrightunsigned(key, 32) * (n_blocks * _BLOCK_WORDS), 32
    )
    bit_mask = F.lit(0).cast("long")
    for shift in range(0, 30, 6):
        bit_index = F.shiftright(key, shift).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    def get_block_index(index: Column) -> Column:
        return F.shiftright(index, _BLOCK_WORDS.bit_length() - 1)

    zero_words = df.sparkSession.range(n_blocks * _BLOCK_WORDS).withColumn(
        "bits", F.lit(0).cast("long")
    )
    words = (
        zero_words.union(keys_df.select(word_index, bit_mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    bitmap = store(
        words.groupBy(get_block_index(F.col("id")).alias("_block")).agg(
            sorted_words.alias("_words")
        )
    )
    is_set = (
        F.get("_words", word_index.bitwiseAND(_BLOCK_WORDS - 1).cast("int")).bitwiseAND(
            bit_mask
        )
        == bit_mask
    )
    return df.join(
        F.broadcast(bitmap), (get_block_index(word_index) == F.col("_block")) & is_set
    ).drop("_block", "_words")


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column `excluded_keys`, which is broadcast if small enough."""
    excluded_keys = store(excluded_keys.distinct().toDF("_unwanted"))
    max_broadcast_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_OPTION, str(DEFAULT_BROADCAST_ROWS))
    )
    strategy = (
        "broadcast" if excluded_keys.count() <= max_broadcast_rows else "shuffle_hash"
    )
    return df.join(
        excluded_keys.hint(strategy), key == excluded_keys["_unwanted"], "left_anti"
    )
