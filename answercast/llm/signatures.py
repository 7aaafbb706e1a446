"""Bit-sliced Bloom filter signatures of documents (Goodwin et al., "BitFunnel").

A signature contains one key per term for each of the `TERM_FREQUENCY_LEVELS` that the term reaches in the
document. A slice stores one bit position across many signatures, so ANDing a key's slices gives a bitmap of all
documents that contain the key, plus a few false positives. Signature width is sized per document, and
signatures of the same width are sliced together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from answercast.llm.batches import (
    offsets_to_segment_ids,
    pack_binary,
    find_run_offsets,
    split_words,
    unpack_binary,
)

# Minimum term frequency for each level.
TERM_FREQUENCY_LEVELS = (1, 2, 3, 5, 9, 17, 33)

_NUM_PROBES = 4
_DOCUMENTS_PER_BLOCK = 512
# Byte lookup table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
# Odd multipliers that map a term hash to a bit position for each level and probe.
_HASH_MULTIPLIERS = np.array(
    [
        [
            xxhash.xxh3_64_intdigest(f"{level}:{probe}".encode()) | 1
            for probe in range(_NUM_PROBES)
        ]
        for level in TERM_FREQUENCY_LEVELS
    ],
    np.uint64,
)


class TermCounts(NamedTuple):
    """Term frequencies per (text, term) pair, sorted by text. `lengths` is the total term count of each text."""

    vocabulary: pa.Array
    text: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    lengths: np.ndarray


class SignatureBlock(NamedTuple):
    """Signatures of equal width: the indices of their `texts`, and one bitmap over those texts per bit position."""

    texts: np.ndarray
    slices: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms per text. A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased."""
    data, offsets = unpack_binary(texts, np.uint8)
    words = split_words(
        pack_binary(_SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
    )
    pairs, occurrences = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    return TermCounts(
        words.distinct,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        occurrences,
        np.diff(words.offsets),
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each term, from which its signature keys are derived."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(terms),
    )


def build_bit_sliced_signatures(
    counts: TermCounts, bits_per_key: int
) -> Iterator[SignatureBlock]:
    """Yield signature blocks for all texts that contain a term, allocating at least `bits_per_key` bits per key."""
    hashes = hash_terms(counts.vocabulary)[counts.term]
    key_counts = np.bincount(
        counts.text,
        np.searchsorted(TERM_FREQUENCY_LEVELS, counts.occurrences, "right"),
        len(counts.lengths),
    )
    log2_widths = np.ceil(np.log2(np.maximum(key_counts * bits_per_key, 2))).astype(int)
    texts_by_width = np.flatnonzero(key_counts)[
        np.argsort(log2_widths[key_counts > 0], kind="stable")
    ]
    for width_group in np.split(
        texts_by_width, find_run_offsets(log2_widths[texts_by_width])[1:-1]
    ):
        for texts in (
            width_group[start : start + _DOCUMENTS_PER_BLOCK]
            for start in range(0, len(width_group), _DOCUMENTS_PER_BLOCK)
        ):
            columns = np.full(len(key_counts), -1, np.int16)
            columns[texts] = np.arange(len(texts))
            bits = np.zeros((1 << log2_widths[texts[0]], len(texts)), bool)
            entries = np.flatnonzero(columns[counts.text] >= 0)
            for level, min_frequency in enumerate(TERM_FREQUENCY_LEVELS):
                entries = entries[counts.occurrences[entries] >= min_frequency]
                bits[
                    _bit_positions(hashes[entries], level, len(bits)),
                    columns[counts.text[entries]],
                ] = True
            yield SignatureBlock(texts, np.packbits(bits, axis=1))


def weighted_slice_sums(
    slices: np.ndarray,
    n_docs: int,
    hashes: np.ndarray,
    weights: np.ndarray,
    query_indices: np.ndarray,
    n_queries: int,
) -> Iterator[np.ndarray]:
    """Yield an `n_queries` x `n_docs` matrix per frequency level, summing the weights of terms that may reach it.

    `hashes`, `weights` and `query_indices` have one element per term of each query. Every sum is an upper bound.
    """
    entries = np.arange(len(hashes))
    bitmaps = np.uint8(0xFF)
    for level in range(len(TERM_FREQUENCY_LEVELS)):
        bitmaps = bitmaps & np.bitwise_and.reduce(
            slices.take(_bit_positions(hashes[entries], level, len(slices)), axis=0)
        )
        has_match = bitmaps.any(axis=1)
        entries = entries[has_match]
        bitmaps = bitmaps[has_match]
        rows, doc_indices = np.divmod(
            np.flatnonzero(np.unpackbits(bitmaps, axis=1, count=n_docs).view(bool)),
            n_docs,
        )
        sums = np.bincount(
            query_indices[entries][rows] * n_docs + doc_indices,
            weights[entries][rows],
            n_queries * n_docs,
        )
        yield sums.astype(np.int64).reshape(n_queries, n_docs)


def _bit_positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Return one row of bit positions per probe. `width` must be a power of two."""
    return (
        _HASH_MULTIPLIERS[level][:, None] * hashes >> np.uint64(65 - width.bit_length())
    ).view(np.int64)
