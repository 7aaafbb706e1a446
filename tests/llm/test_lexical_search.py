"""Test signature-based search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from answercast.llm import lexical_search, queries, queries_sql
from answercast.llm.lexical_search import SearchSettings, build_index, search
from tests.compare import assert_same_rows, run_sql
from tests.tables import table

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, settings):
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def score(terms, counts):
        norm = settings.k1_tenths * (
            100
            - settings.b_percent
            + settings.b_percent * counts.total() * num_docs // total_terms
        )
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + norm))
            for term in terms
            if (tf := counts[term])
        )

    results = Counter()
    for query_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in extract_terms(text)
        }
        ranked = sorted(
            (-score(terms, counts), doc_id is not None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        results.update(
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[: settings.top], 1)
            if neg_score
        )
    return results


def make_zipf_texts(seed, num_texts, max_words):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    weights = [1 / rank for rank in range(1, 3001)]
    return [
        (n, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words))))
        for n in range(num_texts)
    ]


@pytest.mark.parametrize(
    ("bits_per_key", "settings"),
    [
        (12, SearchSettings(top=10)),
        (1, SearchSettings(top=3, k1_tenths=0, b_percent=100, terms_at_once=90)),
    ],
    ids=["usual", "saturated signatures and several blocks"],
)
def test_search_matches_brute_force(spark, bits_per_key, settings):
    docs = make_zipf_texts(1, 1500, 400)
    items = make_zipf_texts(2, 25, 12)
    docs += [(2000 + i, items[0][1]) for i in range(700)]
    index = build_index(table(spark, DOCS, docs).repartition(2), bits_per_key)
    result_df = search(index, table(spark, ITEMS, items), settings)
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        docs, items, settings
    )


def test_signatures_prune_most_documents(spark, monkeypatch):
    original_rescore = lexical_search._rescore
    candidate_counts = []

    def rescore_spy(index, block, candidates):
        candidate_counts.append(candidates.count())
        return original_rescore(index, block, candidates)

    monkeypatch.setattr(lexical_search, "_rescore", rescore_spy)
    index = build_index(table(spark, DOCS, make_zipf_texts(1, 3000, 300)))
    search(
        index, table(spark, ITEMS, make_zipf_texts(2, 20, 20)), SearchSettings(top=5)
    )
    assert sum(candidate_counts) < 0.03 * 3000 * 20


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "Été, ÉTÉ_2x"),
        (5, "tea"),
        (5, "tea"),
        (5, "milk"),
        (None, "TEA"),
    ]
    docs += [
        (6, "tea pot 日本語😀"),
        (7, "milk " * 200_000 + "rare"),
        (-(2**40), "tea"),
    ]
    items = [
        (1, None),
        (2, "..."),
        (3, "tea TEA"),
        (4, "Été"),
        (4, "2X rare"),
        (None, "日本語😀 milk"),
        (5, "absent"),
    ]
    index = build_index(
        table(
            spark, f"{DOCS}, key string, score int", [(*row, "mine", 1) for row in docs]
        )
    )
    result_df = search(
        index,
        table(spark, f"{ITEMS}, term int, doc_id int", [(*row, 1, 2) for row in items]),
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        docs, items, SearchSettings()
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "tea")]), ([(1, "")], [(1, "tea")]), ([(1, "tea")], [])],
)
def test_handles_empty_tables(spark, docs, items):
    result_df = search(
        build_index(table(spark, DOCS, docs)), table(spark, ITEMS, items)
    )
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_benchmark_search_matches_reference_sql(spark, medium_data):
    expected = run_sql(queries_sql.TOP_DOCUMENTS_PER_ITEM, medium_data)
    assert_same_rows(queries.benchmark_search(spark, medium_data), expected)
