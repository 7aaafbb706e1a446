"""Test the tokenization automaton against a reference BPE implementation and the `tokenizers` library."""

import json
import os
import random
import tracemalloc
from itertools import pairwise, product
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from answercast.llm import bpe
from answercast.llm.merge_automaton import Merge, compile_merges
from tests.llm.corpora import documents, sort_rows, prose, collect_sorted_rows, table

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"abcde ABC  \n\t\r'.,-019",
    *"\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301İßΣﬁ½²中文😀",
    *(
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "e\u0301",
        "the",
        "ing",
    ),
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        while (left, right) in pairwise(tokens):
            index = list(pairwise(tokens)).index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    for merged in range(2, 22):
        merges.append(
            Merge(*(rng.randrange(rng.randint(2, merged)) for _ in range(2)), merged)
        )
    automaton = compile_merges({0: b"\0", 1: b"\1"}, merges)
    for word in (
        bytes(symbols)
        for length in range(10)
        for symbols in product((0, 1), repeat=length)
    ):
        assert automaton.encode(word) == apply_merges_sequentially(word, merges)


def test_rejects_undefined_merge_tokens_and_unknown_symbols():
    with pytest.raises(ValueError, match="one merge"):
        compile_merges({0: b"a"}, [Merge(0, 2, 1)])
    with pytest.raises(ValueError, match="cannot spell"):
        compile_merges({0: b"a"}, []).encode(b"ab")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (1, None),
        (1, ""),
        (2, " "),
        (3, "a" * 50_000),
        (4, prose(rng, 500_000)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes(),
                reference.decode(ids, skip_special_tokens=False),
            )
        )
    tokenizer = bpe.load_tokenizer(tokenizer_path(name))
    assert collect_sorted_rows(
        bpe.encode(documents(spark, rows), tokenizer, and_decode=True)
    ) == sort_rows(expected)


def test_byte_level_tokenizer_round_trips_text(spark):
    tokenizer = bpe.load_tokenizer(tokenizer_path(TOKENIZER_FILES[1]))
    rows = [(1, "Größe:\t中文 😀  \n"), (2, "")]
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
        )
        == rows
    )
    edge_case_df = table(
        spark,
        [(1, None), (2, np.array([64, 999_999, 65], "<u4").tobytes())],
        "doc_id long, token_ids binary",
    )
    assert collect_sorted_rows(bpe.decode(edge_case_df, tokenizer)) == [
        (1, ""),
        (2, "ab"),
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).count() == 0
    )


def test_rejects_options_that_change_token_ids(tmp_path):
    spec = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.load_tokenizer(str(tmp_path / "dropout.json"))


def test_encode_task_bounds_and_releases_memory(monkeypatch):
    mock_df, mock_release = mock.Mock(), mock.Mock()
    monkeypatch.setattr(bpe, "id_and_text", lambda docs: mock_df)
    monkeypatch.setattr(bpe, "release_free_memory", mock_release)
    bpe.encode(mock.Mock(), bpe.load_tokenizer(tokenizer_path(TOKENIZER_FILES[0])))
    encode_batches, _ = mock_df.mapInArrow.call_args.args
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": ["to be or not " * 300] * 1000}
    )
    tracemalloc.start()
    try:
        num_tokens = sum(
            encoded["n_tokens"].sum().as_py() for encoded in encode_batches([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_tokens == 1_200_000 and peak_bytes < 16 << 20
    assert mock_release.call_count == 2
