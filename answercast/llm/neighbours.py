"""Approximate nearest neighbours by multiprobe cross-polytope hashing, reranked by exact Euclidean distance.

Rows go to their own bucket in each table, and queries to the buckets that they probe. Neighbouring
buckets form a cell, which is the work of one task. A cell with too many rows or queries, such as one
that holds a large group of copies, is cut into a grid of parts, so no candidate is ever left out.

Vectors that are null or zero, that hold a null or non-finite component, or that lack a `vec_id` take
no part. Shorter vectors count as padded with zeros, and other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm.batches import (
    to_list_array,
    flatten_lists,
    offsets_to_segment_ids,
    find_run_offsets,
)
from answercast.llm.cross_polytope import CrossPolytopeHasher
from answercast.llm.expressions import index_range
from answercast.llm.staging import store
from answercast.operators.skew import skew_safe_join

_NEIGHBOURS_DDL = "query_id long, vec_id long, score double"
_EMPTY_NEIGHBOURS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()

# The most elements in one of a task's working matrices.
_MAX_MATRIX_VALUES = 1 << 21
# Squared distances from a matrix product are trusted to this share of the vectors' squared lengths.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """How the tables are laid out and probed."""

    # Every table shuffles each vector once; fewer tables need more probes.
    tables: int = 4
    # Keys get as many bits as leave about this many rows in a bucket.
    bucket_rows: int = 64
    # The vector components, of rows and again of queries, that one task takes.
    cell_values: int = 1 << 20
    # Probes are added until this recall is measured against brute force on at most so many queries.
    target_recall: float = 0.97
    tuning_queries: int = 100
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Each query's `k` nearest rows found: `query_id`, `rank` from 1, `vec_id`, and the distance as `score`.

    Both tables have `vec_id` and `embedding`. A query never finds a row with its own id, and ties go
    to the smaller id. A repeated id counts once, at its smallest distance. A query gets fewer than `k`
    rows only if there are no more. If either table is empty, so is the result.
    """
    rows = _filter_valid_vectors(rows)
    queries = store(_filter_valid_vectors(queries))
    (row_count, row_width), (query_count, query_width) = _count_and_dimension(
        rows
    ), _count_and_dimension(queries)
    if not row_count or not query_count:
        return _rank_neighbours(rows.sparkSession.createDataFrame(_EMPTY_NEIGHBOURS), k)
    bits = max(math.floor(math.log2(row_count / max(settings.bucket_rows, k))), 1)
    hashing = CrossPolytopeHasher(
        max(row_width, query_width), settings.tables, bits, settings.seed
    )
    probes = _tune_probes(rows, queries, k, hashing, settings)
    cell_rows = max(settings.cell_values // hashing.dimension, 1)
    layout = _IndexLayout(hashing, cell_rows, max((cell_rows << bits) // row_count, 1))

    found = store(_search(rows, queries, k, layout, probes))
    while probes < 1 << bits:
        served = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
        starved = queries.join(served, "id", "left_anti")
        if starved.isEmpty():
            break
        probes *= 8
        found = store(
            _rank_neighbours(
                found.unionByName(_search(rows, starved, k, layout, probes)), k
            )
        )
    return found


def _exact_neighbours(
    rows: DataFrame, queries: pa.Table, k: int, dimension: int
) -> DataFrame:
    """Brute force for a few queries held in memory, with each neighbour's `vector`."""
    query_ids, query_vectors = _ids_and_vectors(queries, dimension)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, places in _nearest_in_batches(
                query_ids, query_vectors, *_ids_and_vectors(batch, dimension), k
            ):
                yield found.append_column(
                    "vector", batch["vector"].take(places).cast(pa.list_(pa.float64()))
                )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        rows.mapInArrow(scan, f"{_NEIGHBOURS_DDL}, vector array<double>")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _IndexLayout:
    hashing: CrossPolytopeHasher
    cell_rows: int
    cell_buckets: int

    def cell_of(self, buckets: np.ndarray, table: int) -> np.ndarray:
        return buckets // self.cell_buckets * self.hashing.tables + table


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    require_columns(table, ["vec_id", "embedding"], "the embedding table")
    rows = table.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    # NaN sorts above infinity, and a null component makes the test null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _count_and_dimension(rows: DataFrame) -> tuple[int, int | None]:
    return tuple(rows.agg(F.count("*"), F.max(F.size("vector"))).first())


def _tune_probes(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: CrossPolytopeHasher,
    settings: SearchSettings,
) -> int:
    """The fewest probes per table that reach the target share of the sampled queries' true neighbours."""
    shuffled = queries.dropDuplicates(["id"]).orderBy(F.xxhash64("id"))
    sample = shuffled.limit(settings.tuning_queries).toArrow().sort_by("id")
    truth = (
        _exact_neighbours(rows, sample, k, hashing.dimension)
        .withColumnRenamed("query_id", "id")
        .toArrow()
    )
    if not len(truth):
        return 1 << hashing.bits
    (ids, vectors), (asked_by, neighbours) = (
        _ids_and_vectors(table, hashing.dimension) for table in (sample, truth)
    )
    buckets = [hashing.keys(neighbours, table) for table in range(hashing.tables)]
    tried = 256
    while True:
        needed = np.full(len(truth), np.inf)
        for table in range(hashing.tables):
            for part in _row_slices(len(ids), 8 * tried):
                for query_id, order in zip(
                    ids[part], hashing.probes(vectors[part], table, tried), strict=True
                ):
                    own = np.flatnonzero(asked_by == query_id)
                    neighbour, place = np.nonzero(buckets[table][own, None] == order)
                    np.minimum.at(needed, own[neighbour], place + 1)
        if (
            enough := np.quantile(needed, settings.target_recall, method="higher")
        ) <= tried:
            return int(enough)
        tried *= 8


def _search(
    rows: DataFrame, queries: DataFrame, k: int, layout: _IndexLayout, probes: int
) -> DataFrame:
    indexed = rows.mapInArrow(
        _make_indexer(layout), f"{rows.schema.toDDL()}, cell long, bucket long"
    )
    probing = queries.mapInArrow(
        _make_prober(layout, probes),
        f"{queries.schema.toDDL()}, cell long, buckets array<long>",
    )
    sides = {"row": indexed, "query": probing}

    members = indexed.select("cell", F.lit("row").alias("side")).union(
        probing.select("cell", F.lit("query"))
    )
    parts = [
        F.floor(F.count_if(F.col("side") == side) / layout.cell_rows).alias(
            f"{side}_parts"
        )
        for side in sides
    ]
    crowded = store(
        members.groupBy("cell")
        .agg(*parts)
        .filter(F.greatest("row_parts", "query_parts") > 1)
    )

    def in_grid(side: str, other: str) -> DataFrame:
        own_parts, other_parts = (
            F.greatest(f"{name}_parts", F.lit(1)) for name in (side, other)
        )
        placed = skew_safe_join(sides[side], crowded, "cell").withColumn(
            f"{side}_part", F.pmod(F.xxhash64("id"), own_parts)
        )
        placed = placed.withColumn(
            f"{other}_part", F.explode(index_range(other_parts).cast("array<long>"))
        )
        return placed.drop("row_parts", "query_parts")

    grid = "cell", "row_part", "query_part"
    met = (
        in_grid("row", "query")
        .groupBy(*grid)
        .cogroup(in_grid("query", "row").groupBy(*grid))
    )
    return _rank_neighbours(
        met.applyInArrow(_make_reranker(k, layout.hashing.dimension), _NEIGHBOURS_DDL),
        k,
    )


def _rank_neighbours(found: DataFrame, k: int) -> DataFrame:
    distinct = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return distinct.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _make_indexer(
    layout: _IndexLayout,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _ids_and_vectors(batch, layout.hashing.dimension)
            for table in range(layout.hashing.tables):
                buckets = layout.hashing.keys(vectors, table)
                yield batch.append_column(
                    "cell", layout.cell_of(buckets, table)
                ).append_column("bucket", buckets)

    return index


def _make_prober(
    layout: _IndexLayout, probes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A query travels once to each cell, with the list of buckets that it probes there."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = probes * layout.hashing.dimension
        for batch in (
            whole[part] for whole in batches for part in _row_slices(len(whole), width)
        ):
            _, vectors = _ids_and_vectors(batch, layout.hashing.dimension)
            for table in range(layout.hashing.tables):
                buckets = np.sort(layout.hashing.probes(vectors, table, probes), axis=1)
                cells = layout.cell_of(buckets, table)
                starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                visits = batch.take(starts // cells.shape[1]).append_column(
                    "cell", cells.ravel()[starts]
                )
                yield visits.append_column(
                    "buckets",
                    to_list_array(buckets.ravel(), np.append(starts, cells.size)),
                )

    return probe


def _make_reranker(k: int, dimension: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rerank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        (ids, vectors), (query_ids, query_vectors) = (
            _ids_and_vectors(table, dimension) for table in (rows, queries)
        )
        buckets, (probed, offsets) = rows["bucket"].to_numpy(), flatten_lists(
            queries["buckets"]
        )
        order = probed.argsort()
        probed = probed[order]
        probers = offsets_to_segment_ids(offsets)[order]
        found, held = [], 0
        for start, stop in pairwise(find_run_offsets(buckets)):
            asking = probers[
                slice(*probed.searchsorted([buckets[start], buckets[start] + 1]))
            ]
            for batch, _ in _nearest_in_batches(
                query_ids[asking],
                query_vectors[asking],
                ids[start:stop],
                vectors[start:stop],
                k,
            ):
                found.append(batch)
                held += len(batch)
            if held > _MAX_MATRIX_VALUES:
                found = _merge_top_k(found, k).to_batches()
                held = 0
        return _merge_top_k(found, k)

    return rerank


def _nearest_in_batches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of each query's `k` nearest, with their places in `vectors`.

    A matrix product shortlists them, and their distances are then computed from the differences.
    """
    squares = (vectors**2).sum(axis=1)
    depth = min(k + len(ids) - len(np.unique(ids)), len(ids)) - 1
    for part in _row_slices(len(queries), len(vectors)):
        asking = queries[part]
        is_other = query_ids[part, None] != ids
        rough = np.where(is_other, squares - 2 * asking @ vectors.T, np.inf)
        bar = np.partition(rough, depth, axis=1)[:, depth] + _ROUNDING_TOLERANCE * (
            squares.max() + (asking**2).sum(axis=1)
        )
        query, place = np.nonzero(is_other & ~(rough > bar[:, None]))
        scores = np.zeros(len(query))
        for pairs in _row_slices(len(query), vectors.shape[1]):
            scores[pairs] = np.linalg.norm(
                asking[query[pairs]] - vectors[place[pairs]], axis=1
            )
        columns = query_ids[part][query], ids[place], scores
        best = _top_k_indices(*columns, k)
        yield pa.record_batch(
            [column[best] for column in columns], schema=_EMPTY_NEIGHBOURS.schema
        ), place[best]


def _merge_top_k(batches: list[pa.RecordBatch], k: int) -> pa.Table:
    found = pa.Table.from_batches(batches, _EMPTY_NEIGHBOURS.schema)
    return found.take(
        _top_k_indices(*(column.to_numpy() for column in found.columns), k)
    )


def _top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """The places of each query's `k` best pairs with distinct ids."""
    order = np.lexsort((scores, ids, query_ids))
    order = order[
        np.union1d(find_run_offsets(query_ids[order]), find_run_offsets(ids[order]))[
            :-1
        ]
    ]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    runs = find_run_offsets(query_ids[order])
    return order[np.arange(len(order)) - runs[offsets_to_segment_ids(runs)] < k]


def _ids_and_vectors(
    rows: pa.Table | pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_lists(rows["vector"])
    vectors = np.zeros((len(rows), dimension))
    vectors[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return rows["id"].to_numpy(), vectors


def _row_slices(count: int, width: int) -> Iterator[slice]:
    """Cut `count` rows of a matrix `width` wide into slices that fit in `_MATRIX_VALUES`."""
    step = max(_MAX_MATRIX_VALUES // width, 1)
    return (slice(start, start + step) for start in range(0, count, step))
