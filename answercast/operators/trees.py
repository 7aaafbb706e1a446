"""Inference for gradient-boosted trees stored as a node table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from answercast.columns import MISSING_VALUE, require_columns
from answercast.operators.tables import create_local_table
from answercast.sources.schemas import INT, MODEL_NODES_SCHEMA, STRING, schema

logger = logging.getLogger(__name__)

# Upper bound on the nodes broadcast to executors. Model size depends on hyperparameters, not on
# data volume; this is about twice the node count of 1,000 full trees of depth 10.
MAX_MODEL_NODES = 4_000_000

# Clipping log-odds to this bound keeps probabilities strictly between 0 and 1 in double precision.
MAX_LOG_ODDS = 36.0

# A tree is an array of these records, with children before their parents. `children` holds the indices
# of the left, right and missing-value children. A leaf has height 0 and points to itself.
_NODE_DTYPE = np.dtype(
    [
        ("input", int),
        ("threshold", float),
        ("children", int, 3),
        ("value", float),
        ("height", int),
    ]
)
_BRANCHES = "left", "right", "missing"

# Up to this many nodes, evaluating every split for every row is faster than traversing each row's path.
_SMALL_TREE = 50
# The same holds for a large tree's top levels. Below them, rows that reached a leaf are filtered out every few levels.
_TOP_LEVELS, _LEVELS_AT_ONCE = 3, 4


@dataclass(frozen=True)
class TreeModel:
    """A saved model: its node table rows, its input columns and its trees in iteration order."""

    spark: SparkSession
    name: str
    nodes: pa.Table
    inputs: tuple[str, ...]
    iterations: dict[int, list[np.ndarray]]
    # Whether the last input is a base margin (initial log-odds) that the trees add to.
    continues: bool = False

    def log_odds(self) -> Column:
        """Return the sum of each row's leaf values. Requires the model's input columns."""
        predict = _make_predictor(self.broadcast, self.continues, by_iteration=False)
        return F.arrow_udf(predict, "double")(*self.input_columns())

    def probability(self) -> Column:
        """Return the predicted probability of a correct answer."""
        return 1 / (
            1
            + F.exp(
                -F.greatest(
                    F.least(self.log_odds(), F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
                )
            )
        )

    def probability_by_iteration(self) -> Column:
        """Return an array of the predicted probabilities after each boosting iteration."""
        predict = _make_predictor(self.broadcast, self.continues, by_iteration=True)
        return F.arrow_udf(predict, "array<double>")(*self.input_columns())

    def starting_at(self, iteration: int) -> "TreeModel":
        """Return a copy with all trees up to and including `iteration` grouped under that iteration."""
        initial_trees = [
            tree
            for iteration_num, trees in self.iterations.items()
            if iteration_num <= iteration
            for tree in trees
        ]
        later_iterations = {
            iteration_num: trees
            for iteration_num, trees in self.iterations.items()
            if iteration_num > iteration
        }
        return replace(self, iterations={iteration: initial_trees} | later_iterations)

    def added_to(self, column: str) -> "TreeModel":
        """Return a copy that uses the log-odds in `column` as its base margin instead of zero."""
        return replace(self, inputs=(*self.inputs, column), continues=True)

    def input_columns(self) -> list[Column]:
        """Return the inputs cast to double. A model with no inputs gets a placeholder so the UDF knows the batch size."""
        return [F.col(name).cast("double") for name in self.inputs] or [
            F.lit(0.0).alias("nothing")
        ]

    @cached_property
    def broadcast(self) -> Broadcast:
        """The broadcast variable holding each iteration's trees."""
        return self.spark.sparkContext.broadcast(list(self.iterations.values()))


def load_models(
    nodes: DataFrame, names: Sequence[str] | None = None
) -> dict[str, TreeModel]:
    """Load the named models from a node table, or all models by default."""
    require_columns(nodes, MODEL_NODES_SCHEMA.names, "the model table")
    selected_nodes = (
        nodes if names is None else nodes.where(F.col("model").isin(*names))
    )
    if selected_nodes.count() > MAX_MODEL_NODES:
        raise ValueError(
            f"more than {MAX_MODEL_NODES:,} nodes; load the models one at a time"
        )
    node_table = (
        selected_nodes.select(*MODEL_NODES_SCHEMA.names)
        .toArrow()
        .cast(to_arrow_schema(MODEL_NODES_SCHEMA))
    )
    available_names = sorted(node_table["model"].unique().to_pylist())
    if missing_names := [name for name in names or () if name not in available_names]:
        raise ValueError(
            f"the model table has no model named {', '.join(missing_names)}"
        )
    spark = nodes.sparkSession
    return {
        name: assemble_model(spark, name, node_table.filter(pc.field("model") == name))
        for name in names or available_names
    }


def load_model(nodes: DataFrame, name: str) -> TreeModel:
    """Load a single model from a node table."""
    return load_models(nodes, [name])[name]


def compute_feature_importance(
    nodes: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Compute the split count and normalised mean gain per model and feature.

    Every model gets a row for each of `features`, which defaults to the features used by any model.
    """
    feature_names = (
        F.lit(list(features))
        if features
        else nodes.agg(F.collect_set("feature_name")).scalar()
    )
    model_features = nodes.select("model").distinct().withColumn("names", feature_names)
    split_stats = nodes.groupBy("model", "feature_name").agg(
        F.count("*").alias("split_count"), F.avg("gain").alias("gain")
    )
    gain_share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy("model")))
    return (
        model_features.select("model", F.explode("names").alias("feature_name"))
        .join(split_stats, ["model", "feature_name"], "left")
        .select("model", "feature_name", "split_count", gain_share.alias("gain_share"))
        .fillna(0, ["split_count", "gain_share"])
    )


def compute_tree_shapes(model: TreeModel) -> DataFrame:
    """Compute the tree depth (0 for a single leaf) and leaf count per iteration."""
    shapes = []
    for iteration, trees in model.iterations.items():
        heights = np.concatenate([tree["height"] for tree in trees])
        shapes.append((model.name, iteration, heights.max(), (heights == 0).sum()))
    return create_local_table(
        model.spark,
        shapes,
        schema(model=STRING, iteration=INT, tree_depth=INT, leaf_count=INT),
    )


def assemble_model(spark: SparkSession, name: str, nodes: pa.Table) -> TreeModel:
    """Link one model's nodes into trees. A branch with no leaf value contributes zero and logs a warning."""
    nodes = nodes.sort_by("node_id")
    inputs = tuple(sorted(nodes["feature_name"].drop_null().unique().to_pylist()))
    records = _link_nodes(name, nodes, inputs)
    roots = np.flatnonzero(nodes["is_root"].to_numpy())
    node_iterations = nodes["iteration"].to_numpy()
    iterations = {iteration: [] for iteration in np.unique(node_iterations).tolist()}
    for root in roots:
        iterations[node_iterations[root]].append(_extract_tree(root, records))
    return TreeModel(spark, name, nodes, inputs, iterations)


def _link_nodes(name: str, nodes: pa.Table, inputs: Sequence[str]) -> np.ndarray:
    """Build a record per node, plus a trailing zero-valued sentinel leaf for null or dangling child references."""
    node_ids = nodes["node_id"].combine_chunks()
    node_count = len(nodes)
    left, right, missing = (
        pc.index_in(nodes[f"{branch}_id"], node_ids).fill_null(node_count).to_numpy()
        for branch in _BRANCHES
    )
    threshold = nodes["threshold"].to_numpy()
    value = nodes["leaf_value"].to_numpy()
    missing = np.where(
        nodes["missing_id"].is_valid(),
        missing,
        np.where(threshold >= MISSING_VALUE, left, right),
    )
    is_split = nodes["feature_name"].is_valid().to_numpy()
    is_incomplete = np.where(
        is_split,
        np.isnan(threshold) | (left == node_count) | (right == node_count),
        np.isnan(value),
    )
    if len(incomplete_ids := node_ids.filter(is_incomplete)):
        logger.warning(
            "Model %s has %d incomplete nodes, among them node %s",
            name,
            len(incomplete_ids),
            incomplete_ids[0],
        )

    records = np.zeros(node_count + 1, _NODE_DTYPE)
    splits = np.flatnonzero(is_split)
    records["input"][:node_count] = pc.index_in(
        nodes["feature_name"], pa.array(inputs, pa.string())
    ).fill_null(0)
    records["threshold"][:node_count], records["value"][:node_count] = (
        threshold,
        np.where(is_split | np.isnan(value), 0, value),
    )
    records["children"] = np.arange(node_count + 1)[:, None]
    records["children"][splits] = np.column_stack([left, right, missing])[splits]

    has_height = np.append(~is_split, True)
    for height in count(1):
        if not (is_ready := has_height[records["children"][splits]].all(axis=1)).any():
            break
        records["height"][splits[is_ready]], has_height[splits[is_ready]], splits = (
            height,
            True,
            splits[~is_ready],
        )
    if len(splits):
        raise ValueError(
            f"node {node_ids[splits[0]]} leads to a node that is its own descendant"
        )
    return records


def _extract_tree(root: int, records: np.ndarray) -> np.ndarray:
    levels = [np.array([root])]
    while len(splits := levels[-1][records["height"][levels[-1]] > 0]):
        levels.append(np.unique(records["children"][splits]))
    node_indices = np.unique(np.concatenate(levels))
    height_order = records["height"][node_indices].argsort(kind="stable")
    tree = records[node_indices[height_order]]
    tree["children"] = height_order.argsort()[
        node_indices.searchsorted(tree["children"])
    ]
    return tree


def _make_predictor(
    iterations: Broadcast, continues: bool, by_iteration: bool
) -> Callable[..., pa.Array]:
    """Build a function that maps Arrow batches to log-odds, or to per-iteration probabilities.

    The function is self-contained, so executors do not need this package installed.
    All traversal helpers take a matrix with one row per input feature.
    """

    def find_leaves_by_split(
        tree: np.ndarray, values: np.ndarray, is_missing: np.ndarray
    ) -> np.ndarray:
        leaves_by_node = list(np.arange(len(tree), dtype=np.int8))
        for node_index, (input_index, threshold, children, _, height) in enumerate(
            tree.tolist()
        ):
            if height:
                left, right, missing = (leaves_by_node[child] for child in children)
                non_missing = right + (values[input_index] <= threshold) * (
                    left - right
                )
                leaves_by_node[node_index] = non_missing + is_missing[input_index] * (
                    missing - non_missing
                )
        return leaves_by_node[-1]

    def find_leaves_by_level(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
        rows = np.arange(values.shape[1])
        offsets = tree["input"] * len(rows)
        thresholds = tree["threshold"].copy()
        children = tree["children"].ravel()
        node_indices = np.full_like(rows, len(tree) - 1)
        for _ in range(tree["height"][-1]):
            feature_values = values.take(offsets.take(node_indices) + rows)
            branch = np.maximum(
                ~(feature_values <= thresholds.take(node_indices)),
                np.int8(2) * (feature_values == MISSING_VALUE),
            )
            node_indices = children.take(3 * node_indices + branch)
        return node_indices

    def find_leaves_binary(tree: np.ndarray, imputed: np.ndarray) -> np.ndarray:
        """Traverse a binary tree. `imputed` stacks the matrix twice, with missing values routed left and then right."""
        (left, right, missing), batch_size = tree["children"].T, imputed.shape[1]
        input_indices = tree["input"] + len(imputed) // 2 * (missing != left)
        thresholds = tree["threshold"].copy()
        leaf_count = tree["height"].searchsorted(1)
        index_type = np.min_scalar_type(len(tree)).type

        def descend(node: int, levels: int) -> np.ndarray:
            if not levels or node < leaf_count:
                return index_type(node)
            goes_left = imputed[input_indices[node]] <= thresholds[node]
            right_nodes = descend(right[node], levels - 1)
            return right_nodes ^ (
                goes_left.view(np.uint8)
                * (right_nodes ^ descend(left[node], levels - 1))
            )

        offsets = input_indices * batch_size
        children = np.column_stack([right, left]).ravel()
        node_indices = np.full(batch_size, descend(len(tree) - 1, _TOP_LEVELS), np.intp)
        active_rows = np.flatnonzero(node_indices >= leaf_count)
        while len(active_rows):
            active_nodes = node_indices.take(active_rows)
            for _ in range(_LEVELS_AT_ONCE):
                goes_left = imputed.take(
                    offsets.take(active_nodes) + active_rows
                ) <= thresholds.take(active_nodes)
                active_nodes = children.take(active_nodes + active_nodes + goes_left)
            node_indices[active_rows] = active_nodes
            active_rows = active_rows.compress(active_nodes >= leaf_count)
        return node_indices

    def is_binary_tree(tree: np.ndarray) -> bool:
        """Check that every split routes missing values to a child that non-missing values can also reach."""
        left, right, missing = tree["children"].T
        return (
            (missing == right) | ((missing == left) & ~np.isnan(tree["threshold"]))
        ).all()

    def predict(*inputs: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in inputs])
        is_missing = values == MISSING_VALUE
        get_imputed = cache(
            lambda: np.concatenate(
                [
                    np.where(is_missing, fill_value, values)
                    for fill_value in (-np.inf, np.nan)
                ]
            )
        )

        def find_leaves(tree: np.ndarray) -> np.ndarray:
            if len(tree) <= _SMALL_TREE:
                return find_leaves_by_split(tree, values, is_missing)
            return (
                find_leaves_binary(tree, get_imputed())
                if is_binary_tree(tree)
                else find_leaves_by_level(tree, values)
            )

        log_odds = values[-1] if continues else np.zeros(values.shape[1])
        stages = []
        for trees in iterations.value:
            for tree in trees:
                log_odds = log_odds + tree["value"].take(find_leaves(tree))
            if by_iteration:
                stages.append(log_odds)
        if not by_iteration:
            return pa.array(log_odds)
        probabilities = 1 / (
            1
            + np.exp(-np.column_stack(stages).ravel().clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(probabilities) + 1, len(stages), dtype=np.int32),
            probabilities,
        )

    return predict
