"""Helpers for processing Arrow batches inside Spark tasks."""

import ctypes
import gc
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays are many times larger than the input text, so tasks process about this much at a time.
MAX_BATCH_TEXT_BYTES = 2 << 20

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold a batch in memory.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)


def release_free_memory() -> None:
    """Release memory that the Arrow and glibc (used by NumPy) allocators retain after large temporary arrays."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence of items into slices whose total size exceeds `limit` by less than one item."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def slice_texts_by_bytes(
    texts: pa.Array, limit: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Return slices of about `limit` bytes without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_TEXT_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch[column], limit)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and list offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into binary values, which Spark transfers much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column, or the bytes of a string column, into values and offsets. Inverse of `pack_binary`."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )
