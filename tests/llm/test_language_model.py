"""Test the hidden Markov language model against brute-force path enumeration and word counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from answercast.llm import hidden_markov, language_model
from answercast.llm.batches import lengths_to_offsets
from answercast.llm.language_model import END, FIRST_WORD, RARE, ModelSettings
from tests.llm.corpora import split_ascii_words, documents, prose, words

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 1]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    return hidden_markov.Parameters(
        rng.dirichlet([1] * 3),
        rng.dirichlet([1] * 3, 3),
        rng.dirichlet([1] * 4, 3).T.copy(),
    )


def compute_path_probabilities(model, symbols):
    def joint_probability(path):
        transition_prob = math.prod(model.transition[step] for step in pairwise(path))
        return (
            model.start[path[0]]
            * transition_prob
            * model.emission[symbols, path].prod()
        )

    return {
        path: joint_probability(path)
        for path in product(range(len(model.start)), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hidden_markov.log10_likelihoods(model, *PACKED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_weighted_average_over_all_paths(model):
    expected = hidden_markov.Parameters(*map(np.zeros_like, model))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(model, sequence)
        for path, prob in path_probs.items():
            weight = prob / sum(path_probs.values())
            expected.start[path[0]] += weight
            for step in pairwise(path):
                expected.transition[step] += weight
            np.add.at(expected.emission, (sequence, path), weight)
    assert hidden_markov.expected_counts(
        model, *PACKED_SEQUENCES
    ).flattened() == pytest.approx(expected.flattened(), rel=1e-5)


@pytest.mark.parametrize("listed_words", [10, 1000])
def test_scores_match_reference_regardless_of_listed_words(spark, listed_words):
    rng = random.Random(1)
    train_texts = [prose(rng, 30) for _ in range(40)] + [None, "", "BA\tÉ\x0bba\xa0ba"]
    settings = ModelSettings(
        states=2, iterations=2, emitted_words=10, listed_words=listed_words
    )
    model = language_model.train(documents(spark, enumerate(train_texts)), settings)
    counts = Counter(
        word for text in train_texts for word in [*split_ascii_words(text), None]
    )
    emitted = [word.encode() for word in model.vocabulary.words.to_pylist()[:10]]
    rare_total = 1 + sum(
        count + 1 for word, count in counts.items() if word and word not in emitted
    )

    texts = {
        None: train_texts[-1],
        1: None,
        2: " \n",
        3: "never seen",
        **{doc_id: prose(rng, 6) for doc_id in range(4, 12)},
    }
    scored = language_model.score_documents(
        documents(spark, [*texts.items(), (5, texts[5])]), model
    ).collect()
    assert len(scored) == len(texts) + 1
    assert model.vocabulary.tokens == counts.total()
    for row in scored:
        tokens = split_ascii_words(texts[row.doc_id])
        token_counts = [counts[token] for token in [*tokens, None]]
        symbols = [
            FIRST_WORD + emitted.index(word) if word in emitted else RARE
            for word in tokens
        ] + [END]
        rare_prob = math.prod(
            (counts[word] + 1) / rare_total for word in tokens if word not in emitted
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert row.score == pytest.approx(
            math.log10(
                rare_prob
                * sum(compute_path_probabilities(model.parameters, symbols).values())
            )
        )


def test_states_learn_topics_and_long_texts_do_not_underflow(spark):
    rng = random.Random(2)
    topics = [[f"{word}{topic}" for word in words(rng, 20)] for topic in range(2)]

    def sample_text(vocabulary, num_words):
        return " ".join(rng.choices(vocabulary, k=num_words))

    model = language_model.train(
        documents(spark, [(n, sample_text(topics[n % 2], 60)) for n in range(200)]),
        ModelSettings(states=4),
    )
    held_out_df = documents(
        spark,
        [
            (1, sample_text(topics[0], 100_000)),
            (2, sample_text(topics[0] + topics[1], 200)),
        ],
    )
    single_topic, mixed_topics = sorted(
        language_model.score_documents(held_out_df, model).collect()
    )
    assert (single_topic.score - single_topic.base_score) / single_topic.n_tokens > 0.25
    assert mixed_topics.score < mixed_topics.base_score


def test_handles_empty_tables(spark):
    model = language_model.train(documents(spark, []), ModelSettings(iterations=1))
    (row,) = language_model.score_documents(
        documents(spark, [(1, "two words")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
    assert language_model.score_documents(documents(spark, []), model).collect() == []


def test_every_word_has_emission_probabilities_when_unlimited(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    settings = ModelSettings(
        states=2, iterations=1, emitted_words=None, min_emitted_count=1, listed_words=10
    )
    model = language_model.train(documents(spark, enumerate(texts)), settings)
    vocabulary = model.vocabulary.words.to_pylist()
    tokens = ["w9999", "w0", "w69999"]
    assert model.vocabulary.emitted == len(vocabulary) == 70_000
    (row,) = language_model.score_documents(
        documents(spark, [(1, " ".join(tokens))]), model
    ).collect()
    symbols = [FIRST_WORD + vocabulary.index(word) for word in tokens] + [END]
    assert row.score == pytest.approx(
        math.log10(sum(compute_path_probabilities(model.parameters, symbols).values()))
    )
