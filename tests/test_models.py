"""Tests for scoring, training and evaluating boosted tree models."""

import math
import random
from dataclasses import replace
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from answercast.columns import LABEL, MISSING_VALUE
from answercast.operators import explanations, trees
from answercast.settings import BoostingParams
from answercast.sources import schemas
from answercast.sources.scratch import materialize
from tests.tables import table

SMALL_BOOSTING_CONFIG = BoostingParams(
    "small", max_depth=2, max_iterations=4, min_leaf_rows=5
)


def split(node_id, iteration, feature, threshold, left, right, missing=None):
    return (
        node_id,
        "m",
        iteration,
        node_id % 10 == 0,
        feature,
        threshold,
        left,
        right,
        missing,
        1.0,
        None,
    )


def make_leaf_node(node_id, iteration, value):
    return (
        node_id,
        "m",
        iteration,
        node_id % 10 == 0,
        None,
        None,
        None,
        None,
        None,
        None,
        value,
    )


def load_model_from_nodes(spark, *nodes):
    return trees.load_model(table(spark, schemas.MODEL_NODES_SCHEMA, nodes), "m")


def log_odds(spark, model, values):
    probabilities = (
        table(spark, "x double", zip(values)).select(model.probability()).collect()
    )
    return [
        math.log(probability / (1 - probability)) for (probability,) in probabilities
    ]


def pairwise_auc(scores, labels):
    positive_scores, negative_scores = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.fixture(scope="module")
def planted(spark):
    """Return two synthetic datasets whose labels are mostly positive when x is high or missing."""

    def generate_dataset(seed):
        rng = random.Random(seed)
        features = [
            (float(MISSING_VALUE) if rng.random() < 0.3 else rng.random(), rng.random())
            for _ in range(1500)
        ]
        rows = [
            (x, noise, int((x > 0.5 or x == MISSING_VALUE) == (rng.random() < 0.85)))
            for x, noise in features
        ]
        return materialize(
            table(spark, f"x double, noise double, {LABEL} int", rows).coalesce(1)
        )

    return generate_dataset(1), generate_dataset(2)


@pytest.fixture(params=[100, 0], ids=["by split", "by level"])
def either_walk(request, monkeypatch):
    monkeypatch.setattr(trees, "_SMALL_TREE", request.param)


@pytest.mark.usefixtures("either_walk")
def test_splits_route_ties_left_and_missing_values_to_missing_branch(spark):
    no_missing_branch_tree = [
        split(10, 1, "x", 2.0, 11, 12),
        make_leaf_node(11, 1, -1.0),
        make_leaf_node(12, 1, 1.0),
    ]
    missing_right_tree = [
        split(20, 2, "x", 2.0, 21, 22, missing=22),
        make_leaf_node(21, 2, 0.0),
        make_leaf_node(22, 2, 0.25),
    ]
    three_way_tree = [
        split(30, 3, "x", 2.0, 31, 32, missing=33),
        make_leaf_node(31, 3, 0.0),
        make_leaf_node(32, 3, 0.0),
        make_leaf_node(33, 3, 4.0),
    ]
    model = load_model_from_nodes(
        spark,
        *three_way_tree,
        *missing_right_tree,
        *no_missing_branch_tree,
        make_leaf_node(40, 4, 0.5),
    )
    assert log_odds(spark, model, [2.0, 2.1, -99.0, -100.0]) == pytest.approx(
        [-0.5, 1.75, 3.75, -0.5]
    )


def test_scores_tree_with_hundreds_of_leaves(spark):
    nodes = []

    def build_subtree(node_id, low, high):
        if high - low == 1:
            nodes.append(make_leaf_node(node_id, 1, low / 100))
            return
        middle = (low + high) // 2
        nodes.append(
            split(node_id, 1, "x", middle - 0.5, node_id * 10 + 1, node_id * 10 + 2)
        )
        build_subtree(node_id * 10 + 1, low, middle)
        build_subtree(node_id * 10 + 2, middle, high)

    build_subtree(10, 0, 600)
    assert log_odds(
        spark, load_model_from_nodes(spark, *nodes), map(float, range(600))
    ) == pytest.approx(np.arange(600) / 100)


def test_probabilities_never_reach_zero_or_one(spark):
    for value in -900.0, 900.0:
        assert (
            0
            < spark.range(1)
            .select(
                load_model_from_nodes(spark, make_leaf_node(10, 1, value)).probability()
            )
            .first()[0]
            < 1
        )


@pytest.mark.usefixtures("either_walk")
def test_incomplete_branch_contributes_zero_and_is_logged(spark, caplog):
    model = load_model_from_nodes(
        spark, split(10, 1, "x", 2.0, None, 12), make_leaf_node(12, 1, 1.0)
    )
    assert log_odds(spark, model, [1.0, 3.0]) == pytest.approx([0.0, 1.0])
    assert "1 incomplete nodes" in caplog.text


def test_rejects_cyclic_or_missing_models(spark):
    with pytest.raises(ValueError, match="own descendant"):
        load_model_from_nodes(spark, split(10, 1, "x", 2.0, 10, 10))
    with pytest.raises(ValueError, match="no model named m"):
        load_model_from_nodes(spark)


@pytest.fixture
def fits(monkeypatch):
    """Record the number of trees requested in each MLlib fit call."""
    tree_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        tree_counts.append(estimator.getNumTrees())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return tree_counts


@pytest.mark.parametrize("explained", [3, 40])
def test_contributions_match_brute_force_shapley_values(spark, explained):
    nodes = [
        *(
            split(10, 1, "x", 2.0, 11, 12, missing=13),
            split(11, 1, "y", 1.0, 14, 15),
            split(12, 1, "z", 2.0, 16, None),
        ),
        *(
            make_leaf_node(13, 1, 0.7),
            make_leaf_node(14, 1, -1.0),
            split(15, 1, "x", 1.0, 17, 18),
            make_leaf_node(16, 1, 0.3),
            make_leaf_node(17, 1, 2.0),
        ),
        *(
            split(18, 1, "z", 1.0, 19, 21, missing=21),
            make_leaf_node(19, 1, -0.4),
            make_leaf_node(21, 1, 0.9),
            make_leaf_node(40, 3, 0.1),
        ),
        *(split(30, 2, "y", 3.5, 31, 32), make_leaf_node(31, 2, 0.2)),
        *(
            split(32, 2, "x", 1.0, 33, 34),
            make_leaf_node(33, 2, 5.0),
            make_leaf_node(34, 2, 1.0),
        ),
    ]
    nodes_by_id = {node[0]: node for node in nodes}
    rng = random.Random(3)
    background = [tuple(rng.choices([-99.0, 1.0, 2.0, 3.0], k=3)) for _ in range(60)]
    rows = [tuple(rng.choices([-99.0, 1.0, 2.0, 4.0], k=3)) for _ in range(explained)]

    def compute_expected_value(node_id, row, coalition, node_samples):
        if node_id is None or nodes_by_id[node_id][4] is None:
            return node_id and nodes_by_id[node_id][-1] or 0
        feature, threshold, left, right, missing = nodes_by_id[node_id][4:9]

        def select_child(sample):
            value = sample["xyz".index(feature)]
            return (
                missing
                if missing and value == MISSING_VALUE
                else left if value <= threshold else right
            )

        child_ids = (
            [select_child(row)]
            if feature in coalition
            else list(map(select_child, node_samples)) or [left, right]
        )
        child_values = {
            child: compute_expected_value(
                child,
                row,
                coalition,
                [sample for sample in node_samples if select_child(sample) == child],
            )
            for child in set(child_ids)
        }
        return np.mean([child_values[child] for child in child_ids])

    def evaluate_coalition(row, coalition):
        return sum(
            compute_expected_value(root, row, coalition, background)
            for root in (10, 30, 40)
        )

    input_dfs = (
        table(spark, "x double, y double, z double", samples).coalesce(1)
        for samples in (rows, background)
    )
    for *row, base_value, x, y, z, w in explanations.explain(
        *input_dfs, load_model_from_nodes(spark, *nodes), "xyzw"
    ).collect():
        marginal_contributions = [
            [
                evaluate_coalition(row, order[: order.index(f) + 1])
                - evaluate_coalition(row, order[: order.index(f)])
                for f in "xyz"
            ]
            for order in permutations("xyz")
        ]
        assert [base_value, x, y, z, w] == pytest.approx(
            [evaluate_coalition(row, ""), *np.mean(marginal_contributions, axis=0), 0],
            abs=1e-12,
        )
