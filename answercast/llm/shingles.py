"""Compute each document's set of word shingles and identify those shared with other documents.

A shingle unique to one document adds to its set size but not to any intersection, so it is dropped after
counting. To keep corpus-wide counting cheap, hashes are truncated to four bytes and shuffled in blocks.
Counts are pre-aggregated within each chunk of documents, so frequent shingles do not become hot keys.
A truncated-hash collision can only make a shingle appear shared, which costs time but does not affect results.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    split_words,
    unpack_binary,
)
from answercast.llm.documents import id_and_text
from answercast.llm.staging import store

SHINGLE_DTYPE = np.dtype("<u8")
CHUNK_BYTES = 4 << 20

# Each task aggregates the shingle counts for this many chunks' worth of text.
_CHUNKS_PER_BUCKET = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_DDL = "doc_id long, n_shingles long, fingerprint binary, shared binary, rarest array<long>, commonness double"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as a flat array, with per-text offsets.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), SHINGLE_DTYPE, len(vocabulary)
    )[words.codes]
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, width - lengths, 0).clip(min=0)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)

    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), SHINGLE_DTYPE)
    for shift in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[shift : shift + len(window_hashes)]
    counts = (lengths + padding - width + 1).clip(min=0)
    shingles = window_hashes[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def profile_documents(
    docs: DataFrame, width: int, threshold: Fraction, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return a materialized table of shingle profiles, with `doc_id` and `n_shingles` for every row.

    Documents with enough shared shingles to reach the similarity `threshold` also get a set `fingerprint`, their
    `shared` shingles, and the `rarest` of those for prefix filtering: any pair that reaches `threshold` overlaps in
    `rarest`. `commonness` grows with the shingles' document frequency, so it peaks at a near-duplicate cluster's centre.
    """
    texts = id_and_text(docs)
    n_chunks = max(
        math.ceil(
            (texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / chunk_bytes
        ),
        1,
    )
    n_buckets = math.ceil(n_chunks / _CHUNKS_PER_BUCKET)
    chunked = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks))
    ).groupBy("chunk")
    partial_counts = chunked.applyInArrow(
        _make_shingle_counter(width, n_buckets),
        "chunk long, bucket long, remainders binary, counts binary",
    )
    frequency_levels = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_frequency_levels, "chunk long, bucket long, levels binary"
    )
    return store(
        chunked.cogroup(frequency_levels.groupBy("chunk")).applyInArrow(
            _make_profiler(width, threshold), _PROFILE_DDL
        )
    )


def _make_shingle_counter(width: int, n_buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that emits a chunk's sorted distinct shingles and their counts, one block per hash range."""

    def count_shingles(chunk: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(chunk["text"].combine_chunks(), width)[0], return_counts=True
        )
        bucket_ids, starts = np.unique(
            (shingles >> 32) * n_buckets >> 32, return_index=True
        )
        offsets = np.append(starts, len(shingles))
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(bucket_ids)),
                "bucket": bucket_ids.astype(np.int64),
                "remainders": pack_binary(shingles.astype(np.uint32), offsets),
                "counts": pack_binary(counts.clip(max=255).astype(np.uint8), offsets),
            }
        )

    return count_shingles


def _aggregate_frequency_levels(blocks: pa.Table) -> pa.Table:
    """Return a log-scaled document frequency level for each shingle in each block; 0 means a single document."""
    (remainders, offsets), (counts, _) = unpack_binary(
        blocks["remainders"], np.uint32
    ), unpack_binary(blocks["counts"], np.uint8)
    _, inverse = np.unique(remainders, return_inverse=True)
    levels = np.ceil(4 * np.log2(np.bincount(inverse, counts))).astype(np.uint8)
    return blocks.select(["chunk", "bucket"]).append_column(
        "levels", pack_binary(levels[inverse], offsets)
    )


def _make_profiler(
    width: int, threshold: Fraction
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def profile_chunk(chunk: pa.Table, level_blocks: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(chunk["text"].combine_chunks(), width)
        levels, _ = unpack_binary(level_blocks.sort_by("bucket")["levels"], np.uint8)
        levels = levels[np.unique(shingles, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(levels > 0)[offsets])
        # Prefix filter: a match covers at least `threshold` of the set, so it must contain one of this many shared shingles.
        prefix_lengths = (
            shared_counts + (-sizes * threshold.numerator // threshold.denominator) + 1
        )

        fingerprints, shared, rarest = ([None] * len(chunk) for _ in range(3))
        for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
            doc_shingles, doc_levels = (
                values[offsets[row] : offsets[row + 1]] for values in (shingles, levels)
            )
            is_shared = doc_levels > 0
            fingerprints[row], shared[row] = (
                xxhash.xxh3_128_digest(doc_shingles),
                doc_shingles[is_shared].tobytes(),
            )
            rarest[row] = doc_shingles[is_shared][
                doc_levels[is_shared].argsort(kind="stable")[: prefix_lengths[row]]
            ].view(np.int64)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shared": pa.array(shared, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
                "commonness": np.diff(lengths_to_offsets(levels)[offsets])
                / sizes.clip(min=1),
            }
        )

    return profile_chunk
