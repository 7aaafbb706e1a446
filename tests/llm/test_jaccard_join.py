"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from answercast.llm import jaccard_join
from answercast.llm.components import connected_components
from answercast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_components,
)
from answercast.llm.voronoi import SetSpace
from tests.llm.corpora import (
    split_ascii_words,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    table,
    words,
)

SMALL_TASK_SETTINGS = JoinSettings(
    words=4, min_percent=85, chunk_bytes=9000, region_bytes=60_000
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets, min_percent):
    pairs = combinations(sets.items(), 2)
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def brute_force_jaccard_join(rows, settings):
    shingle_sets = {}
    for doc_id, text in rows:
        text = split_ascii_words(text)
        shingle_sets[doc_id] = {
            tuple(text[n : n + settings.words])
            for n in range(max(len(text) - settings.words + 1, 1))
            if text
        }
    edges = find_similar_pairs(shingle_sets, settings.min_percent)
    components = find_connected_components(shingle_sets, edges)
    degrees = Counter(chain(*edges))
    result = (
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )
    return sort_rows(row if settings.count_links else row[:3] for row in result)


def make_near_duplicate_corpus(rng):
    """Generate chains of small edits, a dense cluster of near-duplicates, and texts built from shared passages."""
    cluster_text = words(rng, 80)
    passages = [words(rng, 25) for _ in range(8)]
    texts = [words(rng, 60) for _ in range(6)]
    for source in [None] * 120 + [cluster_text] * 80:
        text = list(source or rng.choice(texts[-8:]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(["ba", "de", "fi"])
        texts.append(text)
    texts += [
        sum(rng.sample(passages, rng.randint(1, 3)), []) + words(rng, rng.randint(0, 4))
        for _ in range(80)
    ]
    texts += [words(rng, rng.randint(0, 2)) for _ in range(40)]
    return list(
        zip(rng.sample(range(10**12), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize("percent", [40, 70, 85, 100])
@pytest.mark.parametrize("spread", [15, 60, 300, 2000])
@pytest.mark.parametrize("count_links", [False, True])
def test_each_similar_pair_is_found_in_exactly_one_region(count_links, spread, percent):
    rng = random.Random(spread)
    sets = {
        n: set(range(start := rng.randrange(spread), start + rng.randint(25, 40)))
        for n in range(200)
    }
    shared_shingles = [
        np.array(sorted(members), "<u8").tobytes() for members in sets.values()
    ]
    sizes = list(map(len, sets.values()))
    rows = pa.table(
        {
            "doc_id": list(sets),
            "n_shingles": sizes,
            "shared": shared_shingles,
            "copies": [1] * 200,
        }
    )
    space = SetSpace(rows, Fraction(percent, 100), count_links)
    edges = find_similar_pairs(sets, percent)
    space.join(np.arange(200), np.zeros(200, np.int64))
    assert find_connected_components(
        sets, enumerate(space.anchors)
    ) == find_connected_components(sets, edges)
    if count_links:
        assert Counter(dict(enumerate(space.n_links))) == Counter(chain(*edges))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        SMALL_TASK_SETTINGS,
        replace(SMALL_TASK_SETTINGS, count_links=False),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(spark, settings):
    rows = make_near_duplicate_corpus(random.Random(5))
    assert collect_sorted_rows(
        similarity_components(documents(spark, rows), settings)
    ) == brute_force_jaccard_join(rows, settings)


@pytest.fixture
def grouped(monkeypatch):
    """Record how many sets each `_join_in_tasks` call receives for pairwise comparison."""
    original_join = jaccard_join._join_in_tasks
    counts = []

    def join_spy(sets, *args):
        counts.append(sets.count())
        return original_join(sets, *args)

    monkeypatch.setattr(jaccard_join, "_join_in_tasks", join_spy)
    return counts


def test_templated_docs_just_below_threshold_are_not_compared(spark, grouped):
    template = " ".join(f"w{i}" for i in range(30))
    rows = [
        (doc_id, f"{template} a{doc_id} b{doc_id} c{doc_id}") for doc_id in range(3000)
    ]
    result = similarity_components(
        documents(spark, rows), JoinSettings(words=1, min_percent=85)
    )
    assert collect_sorted_rows(result) == sort_rows(
        (doc_id, 33, doc_id, 0) for doc_id, _ in rows
    )
    assert sum(grouped) == 0


def test_dense_cluster_links_to_centre_without_pairwise_comparison(spark, grouped):
    # Each near-duplicate matches the original, but rarely another near-duplicate. Short texts share its changed words.
    rng = random.Random(8)
    original = [f"w{i}" for i in range(30)]
    rows = []
    for doc_id in range(3000):
        changed_words = [f"a{doc_id}", f"b{doc_id}"]
        rows.append((doc_id, " ".join(rng.sample(original, 28) + changed_words)))
        rows.append((10_000 + doc_id, " ".join([*changed_words, f"c{doc_id}"])))
    rows.append((3000, " ".join(original)))
    result = similarity_components(
        documents(spark, rows), JoinSettings(words=1, min_percent=85, count_links=False)
    )
    assert collect_sorted_rows(result.drop("n_shingles")) == sort_rows(
        (doc_id, doc_id if doc_id > 3000 else 0) for doc_id, _ in rows
    )
    assert sum(grouped) == 0


def test_similarity_threshold_is_inclusive(spark):
    tokens = [str(i) for i in range(100)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:85])),
        (3, " ".join(tokens[16:])),
    ]
    settings = JoinSettings(words=1, min_percent=85)
    result = similarity_components(documents(spark, rows), settings)
    assert collect_sorted_rows(result) == [(1, 100, 1, 1), (2, 85, 1, 1), (3, 84, 3, 0)]


def test_drop_near_duplicates_handles_edge_cases(spark):
    long_text = prose(random.Random(6), 200_000)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "A b"),
        (5, "A b"),
        (7, "É"),
        (8, "é"),
        (None, "a b"),
        (10, long_text),
    ]
    docs = documents(
        spark, [*expected_rows, (6, "a\tB\n"), (11, f"{long_text} and more")]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_components(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(7)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 400),
    ]
    result = connected_components(
        table(spark, [*edges, (500, 500)], "one long, other long"), task_edges=60
    )
    assert dict(result.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
