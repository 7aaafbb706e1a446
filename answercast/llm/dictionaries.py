"""Train one zstandard dictionary per text class and compare how well the two compress sliding windows.

Independently trained dictionaries differ mostly by chance, and that noise outweighs the few words that
discriminate between the classes. Each dictionary therefore starts with its own class's marker words, followed by a
shared suffix: the fragments of those words that also occur in the other class, and a background dictionary that
zstandard trains on ordinary texts. A window with no marker word then compresses to the same size with both.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from answercast.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    slice_texts_by_bytes,
    unpack_binary,
)

# Minimum match length for the compressor, in bytes.
_MIN_MATCH = 5
# Windows overlap to catch words at their boundaries, and are short enough that entropy coding cannot mask a match.
_WINDOW, _STRIDE = 60, 52
# Zero padding after each window stops zstandard from storing it uncompressed or skipping matches at its end.
_PADDING = 24
_WINDOWS_PER_BATCH = 1 << 16

_BACKGROUND_BYTES = 4 << 10
_PIECE_BYTES = 512
_MIN_PIECES = 32
# Words are truncated to this many bytes, including the trailing space. A stem is any prefix of the result.
_MAX_WORD_BYTES = 24
# Minimum frequency ratio between the classes, and minimum log-likelihood ratio, for a stem to be significant.
_MIN_ENRICHMENT, _MIN_SURPRISE = 20, 10
# Greedy covering stops when no stem increases the sum of log hit counts over all texts by at least this much.
_MIN_COVER_GAIN = 1.0
# A hit is weaker evidence in a long text, so each text starts with one pseudocount per this many distinct words.
_WORDS_PER_HIT = 150


class DictionaryPair(NamedTuple):
    """The raw contents of the ordinary and toxic dictionaries."""

    ordinary: bytes
    toxic: bytes


class _Stem(NamedTuple):
    """A vocabulary range of words sharing a `length`-byte prefix. `cost` is the number of hits expected by chance."""

    first: int
    stop: int
    length: int
    cost: float


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, lowercased and space-padded, with ASCII punctuation as spaces.

    One bit of each word's first byte is flipped, so that the start of a word cannot match the middle of another.
    """
    data, offsets = unpack_binary(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " "), np.uint8
    )
    data = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )[data]
    is_space = data == ord(" ")
    data[1:] ^= (is_space[:-1] & ~is_space[1:]) * np.uint8(0x20)
    return data, offsets


class DictionaryTrainer:
    """Trains dictionaries on any subset of a labelled text sample (1 for toxic, 0 for ordinary)."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        # Encode texts as word ids, so that each distinct word is stored only once.
        word_to_id = defaultdict(itertools.count().__next__)
        ids_per_text = [
            np.array([word_to_id[word] for word in _distinct_words(text)], np.int32)
            for text in _iter_normalized(texts)
        ]
        words = np.fromiter(word_to_id, f"S{_MAX_WORD_BYTES}", len(word_to_id))
        word_to_id.clear()
        order = words.argsort()
        # A "use" is one (word, text) occurrence. The vocabulary is sorted, so words that share a stem are contiguous.
        self._words = words[order]
        self._word_of_use = order.argsort()[np.concatenate([order[:0], *ids_per_text])]
        self._text_of_use = offsets_to_segment_ids(
            lengths_to_offsets(list(map(len, ids_per_text)))
        )
        self._labels = labels
        self._background = _train_background(texts.filter(labels == 0))

    def train(self, train_mask: np.ndarray) -> DictionaryPair:
        """Train one dictionary per class on the selected texts. The two are identical if either class is missing."""
        class_masks = [
            (train_mask & (self._labels == label))[self._text_of_use]
            for label in (0, 1)
        ]
        counts = [
            np.bincount(self._word_of_use[mask], minlength=len(self._words))
            for mask in class_masks
        ]
        class_prefixes, near_misses = [], set()
        for target, other in (0, 1), (1, 0):
            markers = self._marking_words(
                class_masks[target],
                list(self._distinctive_stems(counts[target], counts[other])),
            )
            class_prefixes.append(b"".join(b"\1 " + word for word in reversed(markers)))
            near_misses.update(
                _near_miss_fragments(markers, self._words[counts[other] > 0])
            )
        shared_suffix = b"\1".join([b"", *sorted(near_misses), self._background])
        return DictionaryPair(
            *(
                b"\1" * 8 + prefix + shared_suffix + b"\1" * 8
                for prefix in class_prefixes
            )
        )

    def _distinctive_stems(
        self, target_counts: np.ndarray, other_counts: np.ndarray
    ) -> Iterator[_Stem]:
        """Yield the stems that are overrepresented in the target class, given per-word counts for both classes."""
        if not target_counts.any() or not other_counts.any():
            return
        odds = target_counts.sum() / other_counts.sum()
        word_lengths = np.strings.str_len(self._words)
        for length in range(_MIN_MATCH - 1, _MAX_WORD_BYTES + 1):
            run_offsets = find_run_offsets(self._words.astype(f"S{length}"))
            target_freq, other_freq = (
                np.add.reduceat(counts, run_offsets[:-1])
                for counts in (target_counts, other_counts)
            )
            expected = np.maximum(target_freq + other_freq, 1) / (1 + odds)
            llr = target_freq * np.log(
                target_freq.clip(1) / (odds * expected)
            ) + other_freq * np.log(other_freq.clip(1) / expected)
            is_distinctive = (target_freq >= _MIN_ENRICHMENT * odds * other_freq) & (
                llr >= _MIN_SURPRISE
            )
            for run in np.flatnonzero(
                is_distinctive & (word_lengths[run_offsets[:-1]] >= length)
            ):
                yield _Stem(
                    run_offsets[run],
                    run_offsets[run + 1],
                    length,
                    odds * other_freq[run],
                )

    def _marking_words(
        self, class_mask: np.ndarray, stems: list[_Stem]
    ) -> dict[bytes, bytes]:
        """Greedily select stems that cover the texts with the fewest hits so far, and return a word-to-stem mapping.

        A stem that is distinctive only because of a cluster of near-duplicates gains little once they are covered.
        """
        if not stems:
            return {}
        first, stop, length, cost = map(np.array, zip(*stems, strict=True))
        occurrences = np.flatnonzero(class_mask)[
            self._word_of_use[class_mask].argsort()
        ]
        low, high = self._word_of_use[occurrences].searchsorted([first, stop])
        pairs = [
            offsets_to_segment_ids(lengths_to_offsets(high - low)),
            self._text_of_use[occurrences[concat_ranges(low, high - low)]],
        ]
        (stem_ids, text_ids), pair_counts = np.unique(pairs, axis=1, return_counts=True)

        hits = np.maximum(np.bincount(self._text_of_use) / _WORDS_PER_HIT, 1)
        markers = {}
        while (
            gains := np.bincount(stem_ids, np.log1p(pair_counts / hits[text_ids]))
            - cost
        ).max() >= _MIN_COVER_GAIN:
            best = gains.argmax()
            word_ids, word_counts = np.unique(
                self._word_of_use[occurrences[low[best] : high[best]]],
                return_counts=True,
            )
            words_by_freq = self._words[
                word_ids[np.argsort(-word_counts, kind="stable")]
            ]
            markers |= {word: word[: length[best]] for word in words_by_freq.tolist()}
            hits[text_ids[stem_ids == best]] += pair_counts[stem_ids == best]
            # Exclude longer and shorter stems of the same words to avoid double-counting their hits.
            cost[(first < stop[best]) & (first[best] < stop)] = np.inf
        return markers


def make_gain_scorer(
    dictionaries: DictionaryPair,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a scorer that returns the bytes saved per window by the toxic dictionary, and each text's window offsets."""
    # Scale the compressor's tables with the dictionary size, so that all of a large dictionary can be matched.
    size_log = max(max(map(len, dictionaries)).bit_length(), 16)
    search_options = {
        "search_log": 8,
        "min_match": _MIN_MATCH,
        "strategy": zstandard.STRATEGY_GREEDY,
    }
    parameters = zstandard.ZstdCompressionParameters(
        window_log=size_log + 3, hash_log=size_log, chain_log=size_log, **search_options
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )

    def compute_gains(
        data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        width = _WINDOW + _PADDING
        windows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
        windows[np.arange(width) >= lengths[:, None]] = 0
        bounds = np.column_stack(
            [np.arange(len(starts)) * width, np.full_like(starts, width)]
        ).astype(np.uint64)
        segments = zstandard.BufferWithSegments(windows.tobytes(), bounds.tobytes())
        frames = (
            compressor.multi_compress_to_buffer(segments) for compressor in compressors
        )
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, compressed), np.int64, len(starts))
            for compressed in frames
        )
        return ordinary_sizes - toxic_sizes

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = normalize(texts)
        window_counts = (
            1 + np.maximum(np.diff(text_offsets) - _WINDOW + _STRIDE - 1, 0) // _STRIDE
        )
        starts = np.repeat(text_offsets[:-1], window_counts) + _STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = np.minimum(
            np.repeat(text_offsets[1:], window_counts) - starts, _WINDOW
        )
        data = np.pad(data, (0, _WINDOW + _PADDING))
        batches = (
            slice(first, first + _WINDOWS_PER_BATCH)
            for first in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [compute_gains(data, starts[batch], lengths[batch]) for batch in batches]
        ), lengths_to_offsets(window_counts)

    return score_texts


def _iter_normalized(texts: pa.Array) -> Iterator[bytes]:
    """Yield each normalized text. Works in batches to limit memory use, since `normalize` makes several copies."""
    for batch in slice_texts_by_bytes(texts):
        data, offsets = normalize(texts[batch])
        yield from (
            data[start:stop].tobytes() for start, stop in itertools.pairwise(offsets)
        )


def _distinct_words(text: bytes) -> list[bytes]:
    return sorted({(word + b" ")[:_MAX_WORD_BYTES] for word in text.split()})


def _train_background(texts: pa.Array) -> bytes:
    """Train the shared background dictionary. Return empty bytes if the sample is too small for zstandard's trainer."""
    corpus = b"".join(_iter_normalized(texts))
    chunks = [
        corpus[start : start + _PIECE_BYTES]
        for start in range(0, len(corpus), _PIECE_BYTES)
    ]
    if len(chunks) < _MIN_PIECES:
        return b""
    return zstandard.train_dictionary(
        _BACKGROUND_BYTES, chunks, k=64, d=6, dict_id=1
    ).as_bytes()


def _near_miss_fragments(
    markers: dict[bytes, bytes], other_words: np.ndarray
) -> Iterator[bytes]:
    """Yield the fragments of marker words that would also match the other class's words, but never a whole stem."""
    other_text = b" " + b"".join(other_words.tolist())
    for fragment in {b" " + stem[:-1] for stem in markers.values()} | {
        word[1:] for word in markers
    }:
        match_mask = bytes(
            fragment[start : start + _MIN_MATCH] in other_text
            for start in range(len(fragment) - _MIN_MATCH + 1)
        )
        yield from (
            fragment[run.start() : run.end() + _MIN_MATCH - 1]
            for run in re.finditer(b"\1+", match_mask)
        )
