"""BPE encoding and decoding of documents with a compiled tokenization automaton.

Token ids are stored as one binary value per document, as little-endian unsigned 32-bit integers,
which is the format that training code memory-maps. Neither encoding nor decoding needs a shuffle.
"""

import json
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    configure_arrow_batch_size,
    concat_ranges,
    release_free_memory,
    split_batches,
    unpack_binary,
)
from answercast.llm.documents import id_and_text
from answercast.llm.merge_automaton import Merge, MergeAutomaton, compile_merges

TOKEN_ID_DTYPE = np.dtype("<u4")

# End-of-word marker in the automaton's labels. Byte-level alphabets never contain it.
_WORD_END = "\0"
# Per-task cache limits: the maximum number of encoded spans and the maximum span length.
_MEMO_ENTRIES, _MEMO_LENGTH = 400_000, 64
# Encoding holds several 64-bit values per span and token, so it uses smaller batches than other operators.
_MAX_BATCH_TEXT_BYTES = 1 << 19
# Sample text split at every kind of boundary that `_find_span_starts` detects.
_SAMPLE_SPANS = "One", ".", " Two", ",3", " \n four;", "\nfive"


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer whose size depends only on the vocabulary.

    The tokenizer file's normalizer and pre-tokenizer split text into words; the automaton applies all merges.
    """

    automaton: MergeAutomaton
    normalizer: tokenizers.normalizers.Normalizer | None
    pre_tokenizer: tokenizers.pre_tokenizers.PreTokenizer
    word_end: str
    added_tokens: dict[str, int]
    arc_labels: pa.Array
    separator: bytes


def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a `tokenizers` BPE file, rejecting options that the automaton does not support.

    The alphabet must be byte-level, with word boundaries before whitespace and between a letter and "." or ",".
    """
    raw_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(raw_json)
    hf_tokenizer = tokenizers.Tokenizer.from_str(raw_json)
    _check_supported(spec, hf_tokenizer)
    vocabulary = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix")
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [
        Merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merge_pairs
    ]
    suffix_to_marker = {"": "", suffix: _WORD_END} if suffix else {"": ""}
    char_to_byte = _byte_alphabet()
    alphabet = {
        vocabulary[char + ending]: (char + marker).encode()
        for char in char_to_byte
        for ending, marker in suffix_to_marker.items()
    }

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    labels = {}
    for token, token_id in (vocabulary | added_tokens).items():
        is_byte_level = spec["decoder"] and all(char in char_to_byte for char in token)
        labels[token_id] = (
            bytes(char_to_byte[char] for char in token)
            if is_byte_level
            else token.encode()
        )
    return Tokenizer(
        compile_merges(alphabet, merges),
        hf_tokenizer.normalizer,
        hf_tokenizer.pre_tokenizer,
        _WORD_END if suffix else "",
        added_tokens,
        pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)], pa.binary()
        ),
        b"" if spec["decoder"] else b" ",
    )


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, and_decode: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens` and `token_ids` for each input row.

    If `and_decode` is set, a `decoded` column holds the text decoded from the token ids.

    Null and empty texts produce no tokens, and long texts are never truncated. Text matching an
    added token is encoded as that token. Null or duplicate document ids pass through, and other
    columns are ignored. Empty input produces empty output.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition, releasing freed memory that a reused worker would otherwise retain across tasks."""
        release_free_memory()
        yield from encode_batches(batches)
        release_free_memory()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_span = _make_span_encoder(tokenizer)
        for batch in split_batches(batches, limit=_MAX_BATCH_TEXT_BYTES):
            ids, offsets = _encode_texts(batch["text"], encode_span)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": pack_binary(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | (
                    {"decoded": _decode_token_ids(tokenizer, ids, offsets)}
                    if and_decode
                    else {}
                )
            )

    configure_arrow_batch_size(docs_df.sparkSession)
    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if and_decode else ""
    )
    return id_and_text(docs_df).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` to text, returning `doc_id` and `decoded` for each input row.

    Null decodes to an empty string, and out-of-vocabulary ids are skipped. If the tokenizer file
    has no decoder, the raw vocabulary tokens are joined with spaces.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            decoded = _decode_token_ids(
                tokenizer, *unpack_binary(batch["token_ids"], TOKEN_ID_DTYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    return token_ids_df.mapInArrow(decode_partition, "doc_id long, decoded string")


def _check_supported(spec: dict, hf_tokenizer: tokenizers.Tokenizer) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        spec["pre_tokenizer"]
    ):
        unsupported.append("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    samples = "".join(_SAMPLE_SPANS), *_SAMPLE_SPANS
    full_text_ids, *span_ids = (
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in samples
    )
    if full_text_ids != list(chain(*span_ids)):
        unsupported.append("words that depend on their neighbours")
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
        ):
            unsupported.append(f"the context rules of {token['content']!r}")
        if token["normalized"] and spec["normalizer"]:
            unsupported.append(f"normalizing {token['content']!r}")
    if unsupported:
        raise ValueError(
            f"the tokenizer needs what is not supported: {', '.join(unsupported)}"
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Visible Latin-1 characters represent themselves; other bytes are assigned code points starting at U+0100.
    """
    printable = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    }
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class _BoundedCache(dict):
    """A memoization cache that stores results only for short keys and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: bytes) -> bytes:
        result = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_LENGTH:
            self[key] = result
        return result


def _make_span_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build a memoized function that encodes a text span as packed token ids."""
    added_token_ids = {
        content: struct.pack("<I", token_id)
        for content, token_id in tokenizer.added_tokens.items()
    }
    added_token_pattern = (
        "|".join(map(re.escape, sorted(added_token_ids, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_token_pattern})").split
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_word(word: str) -> bytes:
        path = tokenizer.automaton.encode((word + tokenizer.word_end).encode())
        return struct.pack(f"<{len(path)}I", *path)

    def encode_span(span: bytes) -> bytes:
        ids = []
        for segment in split_on_added_tokens(span.decode(errors="replace")):
            if segment in added_token_ids:
                ids.append(added_token_ids[segment])
            else:
                ids += [
                    encode_word(word) for word, _ in pre_tokenize(normalize(segment))
                ]
        return b"".join(ids)

    return _BoundedCache(encode_span).__getitem__


def _encode_texts(
    texts: pa.Array, encode_span: Callable[[bytes], bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct span once, and return the concatenated token ids with per-text offsets."""
    data, text_offsets = unpack_binary(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[_find_span_starts(data)] = True
    span_offsets = np.flatnonzero(is_boundary)
    spans = pack_binary(data, span_offsets).dictionary_encode()
    ids, offsets = unpack_binary(
        pa.array(map(encode_span, spans.dictionary.to_numpy(False)), pa.binary()),
        TOKEN_ID_DTYPE,
    )
    codes = spans.indices.to_numpy()
    lengths = np.diff(offsets)[codes]
    return (
        ids[concat_ranges(offsets[codes], lengths)],
        lengths_to_offsets(lengths)[span_offsets.searchsorted(text_offsets)],
    )


def _find_span_starts(data: np.ndarray) -> np.ndarray:
    """Find guaranteed word boundaries: definite starts of whitespace runs, and "." or "," after a lowercase letter."""
    whitespace_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace_positions - distance, mode="clip")
        for distance in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_run_start = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    before_punct = data.take(punct_positions - 1, mode="clip")
    return np.concatenate(
        [
            whitespace_positions[is_run_start],
            punct_positions[(before_punct >= ord("a")) & (before_punct <= ord("z"))],
        ]
    )


def _decode_token_ids(
    tokenizer: Tokenizer, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    has_label = np.append(
        tokenizer.arc_labels.is_valid().to_numpy(zero_copy_only=False), False
    )
    in_vocabulary = has_label.take(ids, mode="clip")
    labels = to_list_array(
        tokenizer.arc_labels.take(ids[in_vocabulary]),
        lengths_to_offsets(in_vocabulary)[offsets],
    )
    joined = pc.binary_join(labels, pa.scalar(tokenizer.separator))
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
