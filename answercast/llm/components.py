"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.llm.expressions import make_struct
from answercast.llm.staging import store
from answercast.operators.skew import skew_safe_join

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame that maps each `node` to the smallest node id in its `component`.

    `edges_df` must have two integer columns. Self-loops are ignored, so only nodes with an edge to
    another node are included. The graph is contracted until at most `task_edges` edges remain, then
    solved in a single task. In each round, nodes that choose the same neighbour are merged, using a
    hash seeded by the round number. A star graph of any size collapses within two rounds.
    """
    return _compute_components(edges_df, task_edges, 0)


def _compute_components(
    edges_df: DataFrame, task_edges: int, round_number: int
) -> DataFrame:
    src_col, dst_col = edges_df.columns
    edges_df = edges_df.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    edges_df = store(edges_df.filter(F.col("low") < F.col("high")).distinct())
    if edges_df.count() <= task_edges:
        return store(
            edges_df.coalesce(1).mapInArrow(
                _label_small_graph, "node long, component long"
            )
        )

    min_hash_endpoint = F.least(
        *(
            make_struct(
                draw=F.xxhash64(F.lit(round_number), endpoint), id=F.col(endpoint)
            )
            for endpoint in edges_df.columns
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("low", "high")).alias("node"),
        min_hash_endpoint.alias("choice"),
    )
    groups_df = store(
        endpoints_df.groupBy("node").agg(F.min("choice")["id"].alias("group"))
    )
    contracted_df = edges_df
    for endpoint in edges_df.columns:
        contracted_df = skew_safe_join(
            contracted_df, groups_df.toDF(endpoint, f"{endpoint}_group"), endpoint
        ).drop(endpoint)

    group_labels_df = _compute_components(
        contracted_df, task_edges, round_number + 1
    ).toDF("group", "label")
    node_labels_df = store(
        skew_safe_join(groups_df, group_labels_df, "group").select(
            "node", F.coalesce("label", "group").alias("label")
        )
    )
    component_ids_df = store(
        node_labels_df.groupBy("label").agg(F.min("node").alias("component"))
    )
    return store(
        skew_safe_join(node_labels_df, component_ids_df, "label").select(
            "node", "component"
        )
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[edges[0]] != parent[edges[1]]).any():
        edges = parent[edges[:, is_unmerged]]
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
