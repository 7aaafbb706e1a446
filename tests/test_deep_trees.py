"""Test scoring with large decision trees. All trees are synthetic."""

import math
import random
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from answercast.columns import MISSING_VALUE
from answercast.operators import trees
from answercast.sources import schemas


def make_predictor(splits, num_nodes):
    """Build a predictor for a tree with the given splits and node count, where each leaf's value is its node ID."""
    nodes = [
        {"node_id": node_id, "model": "m", "iteration": 1, "is_root": not node_id}
        | splits.get(node_id, {"leaf_value": node_id})
        for node_id in range(num_nodes)
    ]
    model = trees.assemble_model(
        None,
        "m",
        pa.Table.from_pylist(nodes, to_arrow_schema(schemas.MODEL_NODES_SCHEMA)),
    )
    return trees._make_predictor(
        SimpleNamespace(value=list(model.iterations.values())),
        False,
        by_iteration=False,
    )


def split(feature, threshold, left_id, missing=None):
    return dict(
        feature_name=feature,
        threshold=threshold,
        left_id=left_id,
        right_id=left_id + 1,
        missing_id=missing,
    )


def find_leaf_id(splits, row):
    node_id = 0
    while node_split := splits.get(node_id):
        value = row[node_split["feature_name"]]
        if value == MISSING_VALUE and node_split["missing_id"]:
            node_id = node_split["missing_id"]
        else:
            node_id = node_split[
                (
                    "left_id"
                    if value is not None and value <= node_split["threshold"]
                    else "right_id"
                )
            ]
    return node_id


@pytest.mark.parametrize(
    ("children", "odd_threshold"),
    [(2, -math.inf), (2, math.inf), (2, math.nan), (3, 0.5)],
)
def test_predictions_match_row_by_row_traversal(children, odd_threshold):
    rng, splits, num_nodes = random.Random(children), {}, 1
    for _ in range(200):
        node_id = rng.choice(
            [node_id for node_id in range(num_nodes) if node_id not in splits]
        )
        threshold = odd_threshold if rng.random() < 0.1 else rng.random()
        splits[node_id] = split(
            rng.choice("xyz"),
            threshold,
            num_nodes,
            rng.choice([None, num_nodes, num_nodes + children - 1]),
        )
        num_nodes += children
    edge_cases = [
        float(MISSING_VALUE),
        float(MISSING_VALUE),
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [
        {name: rng.choice([rng.random(), rng.choice(edge_cases)]) for name in "xyz"}
        for _ in range(2000)
    ]
    leaf_ids = make_predictor(splits, num_nodes)(
        *pa.RecordBatch.from_pylist(rows).columns
    )
    assert leaf_ids.to_pylist() == [find_leaf_id(splits, row) for row in rows]


def test_scoring_is_faster_for_rows_that_reach_shallow_leaves():
    predict = make_predictor(
        {2 * level: split("x", level, 2 * level + 1) for level in range(300)}, 601
    )

    def time_prediction(value):
        start = time.thread_time()
        predict(pa.array(np.full(50_000, value)))
        return time.thread_time() - start

    assert 4 * min(time_prediction(6.5) for _ in range(3)) < time_prediction(1000.0)
