"""Test compression-based toxicity classification on held-out synthetic texts, using nonsense words as insults."""

import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from answercast.llm import toxicity
from answercast.llm.dictionaries import DictionaryTrainer
from tests.llm.corpora import documents, prose, collect_sorted_rows, table, words

INSULTS = ["grumbox", "snarkwit", "blorth", "twerx", "quaggly"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(rng, count):
    tokens = words(rng, count)
    for position in rng.sample(range(count), max(2, count // 40)):
        tokens[position] = rng.choice([str.lower, str.upper])(
            rng.choice(INSULTS)
        ) + rng.choice(["", "!"])
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [
        (doc_id, (prose if doc_id % 6 else insulting)(rng, rng.randint(10, 200)))
        for doc_id in range(900)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (6, 0),
        (5000, 1),
    ]
    return toxicity.train(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        sample_bytes=100_000,
    )


def test_classifies_held_out_documents(spark, rows, model):
    scored = toxicity.score_documents(documents(spark, rows[600:]), model).collect()
    assert sum(row.predicted != (row.doc_id % 6 == 0) for row in scored) <= 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(
        insult.encode() in model.dictionaries.toxic.lower() for insult in INSULTS
    )


def compute_reference_score(text, model):
    """Score a text by compressing each window separately and brute-forcing the span with the most evidence."""
    normalized = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", f" {text.lower()} ".encode())
    marked = re.sub(
        rb"(?<= )[^ ]", lambda match: bytes([match[0][0] ^ 0x20]), normalized
    )
    windows = [
        marked[start : start + 60].ljust(84, b"\0")
        for start in range(0, max(len(marked) - 8, 1), 52)
    ]
    parameters = zstandard.ZstdCompressionParameters(
        window_log=19,
        hash_log=16,
        chain_log=16,
        search_log=8,
        min_match=5,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    zstd_dicts = (
        zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        for content in model.dictionaries
    )
    clean_compressor, toxic_compressor = (
        zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)
        for zstd_dict in zstd_dicts
    )
    gains = [
        len(clean_compressor.compress(window)) - len(toxic_compressor.compress(window))
        for window in windows
    ]
    evidence = [model.window_evidence[min(max(gain, -2), 8) + 2] for gain in gains]
    max_span_evidence = max(
        sum(evidence[start:stop])
        for stop in range(len(gains) + 1)
        for start in range(stop + 1)
    )
    passage_length = min(len(gains), 64)
    features = (
        1,
        math.log1p(max(max_span_evidence - math.log(len(gains) / passage_length), 0)),
        math.log(passage_length),
    )
    return 1 / (1 + math.exp(-model.weights @ features))


def test_scores_match_per_window_compression_reference(spark, rows, model):
    texts = [text for _, text in rows[600:660]] + [
        "",
        "Été!",
        " ".join(text for _, text in rows[700:712]),
    ]
    scored = sorted(
        toxicity.score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [compute_reference_score(text, model) for text in texts]
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(5)
    clean_text = prose(rng, 400_000)
    docs_df = documents(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} {insulting(rng, 300)}"),
            (3, None),
            (3, ""),
            (None, "ba"),
        ],
    )
    assert collect_sorted_rows(
        toxicity.score_documents(docs_df, model).drop("score")
    ) == [(1, 0), (2, 1), (3, 0), (3, 0), (None, 0)]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (1,),
        (3,),
        (3,),
        (None,),
    ]


def test_score_depends_only_on_text(spark, rows, model):
    texts = [text for _, text in rows[:40]]
    scores = dict(
        toxicity.score_documents(
            documents(spark, enumerate(texts + texts[::-1])), model
        )
        .drop("predicted")
        .collect()
    )
    assert [scores[doc_id] for doc_id in range(40)] == [
        scores[79 - doc_id] for doc_id in range(40)
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, rows, labels):
    docs_df = documents(spark, rows[:12])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.train(docs_df, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 12
    )


def test_handles_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        toxicity.score_documents(
            docs_df, toxicity.train(docs_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_trainer_does_not_materialize_every_word_occurrence():
    rng = random.Random(21)
    texts = pa.array([prose(rng, 300) for _ in range(50)] * 20)
    tracemalloc.start()
    try:
        DictionaryTrainer(texts, np.arange(len(texts)) % 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes
