"""Exact Shapley values for the features of a boosted-tree model, in log-odds.

At a split on a feature outside the coalition, a tree averages its branches, weighted by background row counts.
A root-to-leaf path therefore contributes its leaf value times one factor per feature it tests: whether the row
satisfies that feature's splits if it is in the coalition, or the fraction of background rows that do otherwise.
The Shapley value of such a product is the integral of a polynomial, which Gauss quadrature computes exactly.
Functions that run in tasks are closures, so executors do not need this package installed.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.columns import MISSING_VALUE
from answercast.operators.trees import TreeModel

# One split on a path: feature index, threshold, and whether low, high and missing values follow the path.
_Step = tuple[int, float, tuple[bool, bool, bool]]
# A root-to-leaf path: tree index, steps, and leaf value.
_Path = tuple[int, tuple[_Step, ...], float]


def explain(
    df: DataFrame, background: DataFrame, model: TreeModel, features: Sequence[str]
) -> DataFrame:
    """Add `base_value` and a `contribution_<feature>` for each feature. Together they sum to a row's log-odds."""
    sc = df.sparkSession.sparkContext
    trees = (tree for trees in model.iterations.values() for tree in trees)
    paths = [
        path
        for tree_index, tree in enumerate(trees)
        for path in _enumerate_paths(tree_index, tree, len(tree) - 1, ())
    ]
    match_paths = _make_path_matcher(sc.broadcast(paths))
    path_weights = _background_weights(
        paths,
        _count_rows_per_path(background.select(*model.input_columns()), match_paths),
    )
    leaves = [
        (leaf_value, weights)
        for (_, _, leaf_value), weights in zip(paths, path_weights, strict=True)
    ]

    shapley_values = F.arrow_udf(
        _make_shapley_fn(match_paths, sc.broadcast(leaves)), "array<double>"
    )(*model.input_columns())
    columns = {
        "base_value": F.lit(
            float(sum(leaf_value * weights.prod() for leaf_value, weights in leaves))
        )
    }
    for name in features:
        contribution = (
            F.col("_values")[model.inputs.index(name)]
            if name in model.inputs
            else F.lit(0.0)
        )
        columns[f"contribution_{name}"] = contribution
    return df.withColumn("_values", shapley_values).withColumns(columns).drop("_values")


def _enumerate_paths(
    tree_index: int, tree: np.ndarray, node_index: int, steps: tuple[_Step, ...]
) -> Iterator[_Path]:
    feature_index, threshold, children, value, height = tree[node_index].tolist()
    if not height:
        yield tree_index, steps, value
        return
    for child in np.unique(children):
        yield from _enumerate_paths(
            tree_index,
            tree,
            child,
            (*steps, (feature_index, threshold, tuple((children == child).tolist()))),
        )


def _make_path_matcher(
    paths: Broadcast,
) -> Callable[[Sequence[pa.Array]], Iterator[dict[int, np.ndarray]]]:
    """Return a function that yields, for each path, per-feature masks of the rows that satisfy its splits."""

    def match_paths(columns: Sequence[pa.Array]) -> Iterator[dict[int, np.ndarray]]:
        inputs = [column.to_numpy(zero_copy_only=False) for column in columns]
        mask_cache = {}
        for _, steps, _ in paths.value:
            mask_cache, feature_masks = {
                step: mask_cache.get(step) for step in steps
            }, {}
            for step in steps:
                feature_index, threshold, (low, high, missing) = step
                if mask_cache[step] is None:
                    threshold_mask = np.where(
                        inputs[feature_index] <= threshold, low, high
                    )
                    mask_cache[step] = np.where(
                        inputs[feature_index] == MISSING_VALUE, missing, threshold_mask
                    )
                feature_masks[feature_index] = (
                    feature_masks.get(feature_index, True) & mask_cache[step]
                )
            yield feature_masks

    return match_paths


def _count_rows_per_path(inputs: DataFrame, match_paths: Callable) -> dict[int, int]:
    """Count the rows that follow each path."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for path_index, masks in enumerate(match_paths(batch.columns)):
                counts[path_index] += np.all(list(masks.values()), axis=0).sum()
        if counts:
            yield pa.record_batch({"path": list(counts), "rows": list(counts.values())})

    return dict(
        inputs.mapInArrow(count_partition, "path long, rows long")
        .groupBy("path")
        .sum("rows")
        .collect()
    )


def _background_weights(
    paths: Sequence[_Path], path_counts: dict[int, int]
) -> list[np.ndarray]:
    """Return the product of branch weights per path and feature. Nodes with no rows weight left and right equally."""
    node_counts = Counter()
    for path_index, (tree_index, steps, _) in enumerate(paths):
        node_counts.update(
            {
                (tree_index, steps[:depth]): path_counts.get(path_index, 0)
                for depth in range(len(steps) + 1)
            }
        )
    path_weights = []
    for tree_index, steps, _ in paths:
        by_feature = {}
        for depth, (feature_index, _, (low, high, _)) in enumerate(steps):
            parent_count = node_counts[tree_index, steps[:depth]]
            child_count = node_counts[tree_index, steps[: depth + 1]]
            by_feature[feature_index] = by_feature.get(feature_index, 1.0) * (
                child_count / parent_count if parent_count else (low + high) / 2
            )
        path_weights.append(np.array(list(by_feature.values())))
    return path_weights


def _make_shapley_fn(
    match_paths: Callable, leaves: Broadcast
) -> Callable[..., pa.Array]:
    def compute_path_values(
        matches: np.ndarray,
        background_weights: np.ndarray,
        points: np.ndarray,
        quadrature_weights: np.ndarray,
    ) -> np.ndarray:
        deltas = matches - background_weights[:, None]
        integrals = 0
        for point, weight in zip((points + 1) / 2, quadrature_weights / 2, strict=True):
            factors = background_weights[:, None] + point * deltas
            # A factor is 0 only if its delta is 0, in which case the path contributes 0 to every feature.
            integrals += (
                weight * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
            )
        return deltas * integrals

    def compute_shapley_values(*columns: pa.Array) -> pa.Array:
        values = np.zeros((len(columns), len(columns[0])))
        quadrature = cache(np.polynomial.legendre.leggauss)
        for masks, (leaf_value, background_weights) in zip(
            match_paths(columns), leaves.value, strict=True
        ):
            if not masks:
                continue
            matches = np.array(list(masks.values()))
            rule = quadrature(len(masks) // 2 + 1)
            if 2 ** len(masks) < values.shape[1]:
                bits = np.arange(len(masks))[:, None]
                lookup_table = compute_path_values(
                    np.arange(2 ** len(masks)) >> bits & 1, background_weights, *rule
                )
                values[list(masks)] += (leaf_value * lookup_table).take(
                    (matches << bits).sum(axis=0), axis=1
                )
            else:
                values[list(masks)] += leaf_value * compute_path_values(
                    matches, background_weights, *rule
                )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(columns), dtype=np.int32),
            values.T.ravel(),
        )

    return compute_shapley_values
