"""Exact Jaccard similarity self-join over word shingles, using Voronoi partitioning.

Pivots cannot separate unrelated documents, because nearly all pairwise distances are 1. The corpus is therefore
first partitioned into the connected components of documents that share one of their rarest shingles. No link
(a pair at or above the similarity threshold) can cross these initial regions. A region too large for one task is
split around pivots by further Spark jobs; a smaller one is split and joined within its task. The first pivot is the
region's centre, so a large near-duplicate cluster is anchored to it in parallel, with one comparison per member.

Documents with identical shingle sets are deduplicated before the join. Tasks count links without materializing
them: one output row per set is enough to connect each component. Shingles are represented as 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from answercast.llm.components import MAX_EDGES_PER_TASK, connected_components
from answercast.llm.expressions import index_range
from answercast.llm.shingles import CHUNK_BYTES, SHINGLE_DTYPE, profile_documents
from answercast.llm.staging import store, anti_join
from answercast.llm.voronoi import NUM_PIVOTS, SetSpace
from answercast.operators.skew import skew_safe_join
from answercast.operators.tables import union_all
from answercast.sources.schemas import BIGINT, schema

_SET_COLUMNS = ("fingerprint", "doc_id", "copies", "n_shingles", "shared", "commonness")
_JOIN_RESULT_SCHEMA = schema(
    fingerprint=BinaryType(), doc_id=BIGINT, anchor=BIGINT, n_links=BIGINT
)
# Fixed overhead added to each set's estimated size, which bounds the number of sets per task.
_SET_OVERHEAD_BYTES = 2048
# Stop splitting a region if it retains more than this fraction of its parent's size, or reaches this depth.
_LEAST_PROGRESS, _MAX_DEPTH = 0.75, 8
# Below this size, distributing a region across tasks costs more than it saves.
_MIN_REGION_BYTES = 1 << 20
# Approximate number of sets sampled from each region as pivot candidates.
_NUM_PIVOT_CANDIDATES = 4 * NUM_PIVOTS


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    Two documents are linked if their `words`-word shingle sets have a Jaccard similarity of at least `min_percent`.
    `count_links` costs one comparison per link, even within a large near-duplicate cluster, whereas components alone
    need about one per member. The remaining fields control task size and affect performance only.
    """

    words: int = 5
    min_percent: int = 80
    count_links: bool = True
    chunk_bytes: int = CHUNK_BYTES
    region_bytes: int = 16 << 20
    task_edges: int = MAX_EDGES_PER_TASK

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "words must be positive, and min_percent must lie between 1 and 100"
            )

    @property
    def threshold(self) -> Fraction:
        """Minimum Jaccard similarity for two documents to be linked."""
        return Fraction(self.min_percent, 100)


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component)
    and, if `count_links` is set, `n_links`. Other input columns are ignored, and empty input gives empty output.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than the
    shingle size has one shingle; a null or empty text has no shingles and no links. Rows with the same id form one
    node, whose `n_links` is the maximum over those rows. A row with a null id has no links and a null component.
    """
    profiles = profile_documents(
        docs, settings.words, settings.threshold, settings.chunk_bytes
    )
    linkable = profiles.dropna(subset=["doc_id", "fingerprint"])
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    profile_aggs = (
        F.first(name).alias(name)
        for name in ("n_shingles", "shared", "rarest", "commonness")
    )
    sets = store(linkable.groupBy("fingerprint").agg(*dedup_aggs, *profile_aggs))
    joined = store(
        union_all(
            _join_regions(
                _assign_initial_regions(sets, settings),
                _balance_region_bytes(sets, settings),
            )
        )
    )

    degrees = joined.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    canonical = sets.join(degrees, "fingerprint", "left").withColumns(
        {"anchor": F.col("doc_id"), "n_links": n_links}
    )
    canonical = store(canonical.select("fingerprint", "anchor", "n_links"))
    members = skew_safe_join(
        linkable.select("doc_id", "fingerprint"), canonical, "fingerprint"
    )

    edges = members.select("doc_id", "anchor").union(joined.select("doc_id", "anchor"))
    components = connected_components(edges, settings.task_edges).toDF(
        "doc_id", "component_id"
    )
    nodes = (
        members.groupBy("doc_id")
        .agg(F.max("n_links").alias("n_links"))
        .join(components, "doc_id", "left")
    )
    result = skew_safe_join(profiles, store(nodes), "doc_id").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if settings.count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping rows whose id is null or the smallest in its component. All columns are preserved.

    Null and empty texts never match, so they are kept. Texts are never truncated. Rows with the same id are
    kept or dropped together.
    """
    components = similarity_components(docs, replace(settings, count_links=False))
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return anti_join(docs, docs["doc_id"].cast("long"), duplicates)


def _balance_region_bytes(sets: DataFrame, settings: JoinSettings) -> JoinSettings:
    """Cap `region_bytes` at the average shuffle partition size (at least `_MIN_REGION_BYTES`) to avoid stragglers."""
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_bytes = (
        sets.agg(F.sum(_set_size_bytes())).first()[0] or 0
    ) // num_partitions
    return replace(
        settings,
        region_bytes=min(
            settings.region_bytes, max(partition_bytes, _MIN_REGION_BYTES)
        ),
    )


def _assign_initial_regions(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the sets that share a `rarest` shingle with another set, with their connected component as `region`."""
    postings = sets.select("doc_id", F.explode("rarest").alias("shingle"))
    min_ids = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    min_ids = store(min_ids.filter(F.col("first") < F.col("last")).drop("last"))
    edges = skew_safe_join(postings, min_ids, "shingle", "inner").select(
        "doc_id", "first"
    )
    regions = connected_components(edges, settings.task_edges).toDF("doc_id", "region")
    defaults = {"marks": F.lit(0).cast("long"), "anchor": F.lit(None).cast("long")}
    return skew_safe_join(
        sets.select(*_SET_COLUMNS), regions, "doc_id", "inner"
    ).withColumns(defaults)


def _join_regions(regions: DataFrame, settings: JoinSettings) -> Iterator[DataFrame]:
    """Self-join each region, repeatedly splitting oversized ones.

    Yields DataFrames that map each set to an `anchor` in the same component and a partial `n_links` count.
    """
    is_large = F.col("weight").isNotNull()
    for depth in range(_MAX_DEPTH):
        oversized = store(
            _region_stats(regions)
            .filter(F.col("weight") > settings.region_bytes)
            .drop("loose_weight")
        )
        if oversized.isEmpty():
            break
        with_stats = skew_safe_join(regions, oversized, "region")
        yield _join_in_tasks(with_stats.filter(~is_large), ["region"], settings)
        subregions = store(_split_regions(with_stats.filter(is_large), depth, settings))
        yield subregions.select(
            "fingerprint", "doc_id", "anchor", F.lit(0).alias("n_links")
        ).dropna()

        max_ratio = _LEAST_PROGRESS if depth + 1 < _MAX_DEPTH else 0
        is_unsplittable = (F.col("weight") > max_ratio * F.col("parent_weight")) & (
            F.col("weight") > settings.region_bytes
        )
        unsplittable = store(
            _region_stats(subregions, "parent_weight")
            .filter(is_unsplittable)
            .drop("parent_weight")
        )
        with_stats = skew_safe_join(subregions, unsplittable, "region")
        yield _join_in_tasks(
            _build_block_pairs(with_stats.filter(is_large), settings),
            ["region", "low", "high"],
            settings,
        )
        regions = with_stats.filter(~is_large).select(
            "region", *_SET_COLUMNS, "marks", "anchor"
        )
    yield _join_in_tasks(regions, ["region"], settings)


def _set_size_bytes() -> Column:
    return F.octet_length("shared") + _SET_OVERHEAD_BYTES


def _region_stats(regions: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each region's total bytes, its unanchored bytes, and the statistics needed to split it."""
    return regions.groupBy("region", *extra_keys).agg(
        F.sum(_set_size_bytes()).alias("weight"),
        F.sum(F.when(F.col("anchor").isNull(), _set_size_bytes()).otherwise(0)).alias(
            "loose_weight"
        ),
        F.count("*").alias("n_sets"),
        F.min("n_shingles").alias("least_size"),
        F.max(F.struct("commonness", "fingerprint"))["fingerprint"].alias("centre"),
    )


def _blocks(size_bytes: Column, block_bytes: float) -> Column:
    return F.ceil(size_bytes / block_bytes).cast("int")


def _split_regions(regions: DataFrame, depth: int, settings: JoinSettings) -> DataFrame:
    """Split each region into Voronoi cells, replicating its pivot candidates to all of its partitions."""
    members = regions.withColumn(
        "parts", _blocks(F.col("weight"), settings.region_bytes)
    )
    sample_rank = F.pmod(F.xxhash64("region", "fingerprint"), F.col("n_sets"))
    rank = F.when(F.col("fingerprint") == F.col("centre"), -1).otherwise(sample_rank)
    candidates = members.select(
        "region", "parts", rank.alias("rank"), *_SET_COLUMNS
    ).filter(F.col("rank") < _NUM_PIVOT_CANDIDATES)
    candidates = store(candidates).withColumn(
        "part", F.explode(index_range(F.col("parts")))
    )
    salt = F.pmod(F.hash("fingerprint"), F.col("parts")).alias("part")
    linkable = members.filter(_can_link_in_region(settings))
    salted = linkable.select(
        "region", salt, F.col("weight").alias("parent_weight"), *_SET_COLUMNS, "marks"
    )

    cogrouped = salted.groupBy("region", "part").cogroup(
        candidates.groupBy("region", "part")
    )
    subregions = cogrouped.applyInArrow(
        _make_region_splitter(settings),
        f"{salted.schema.toDDL()}, cell long, is_guest boolean, anchor long",
    )
    marks = F.col("marks") + F.col("is_guest").cast("long") * (1 << depth)
    return subregions.withColumns(
        {"region": F.xxhash64("region", "cell"), "marks": marks}
    )


def _can_link_in_region(settings: JoinSettings) -> Column:
    """Return a predicate that checks whether a set's similarity upper bound reaches the threshold.

    The bound assumes that the region's smallest set contains all of this set's shared shingles. This prunes
    templated pages with too much unique text without comparing them.
    """
    max_overlap = F.octet_length("shared") / SHINGLE_DTYPE.itemsize
    return 100 * max_overlap >= settings.min_percent * (
        F.col("n_shingles") + F.col("least_size") - max_overlap
    )


def _make_region_splitter(
    settings: JoinSettings,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the cogroup function that assigns sets to Voronoi cells.

    Unless links are being counted, a set that is linked to its cell's pivot is anchored to that pivot.
    """

    def split_partition(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [("rank", "ascending"), ("fingerprint", "ascending")]
        )
        rows = pa.concat_tables(
            [partition.select(_SET_COLUMNS), candidates.select(_SET_COLUMNS)],
            promote_options="default",
        )
        space = SetSpace(rows, settings.threshold)
        members = np.arange(len(partition))
        pivots, _ = space.choose_pivots(np.arange(len(partition), len(rows)))
        distances, links = zip(
            *(space.compare(pivot, members) for pivot in pivots), strict=True
        )
        cells = []
        for cell, (is_member, is_replica) in enumerate(
            space.regions(np.column_stack(distances))
        ):
            anchors = pa.nulls(len(partition), pa.int64())
            if cell < len(pivots) and not settings.count_links:
                anchors = pa.array(
                    np.full(len(partition), space.ids[pivots[cell]]), mask=~links[cell]
                )
            columns = [
                *partition.columns,
                pa.repeat(cell, len(partition)),
                is_replica,
                anchors,
            ]
            cells.append(
                pa.table(
                    columns, [*partition.column_names, "cell", "is_guest", "anchor"]
                ).filter(is_member)
            )
        return pa.concat_tables(cells)

    return split_partition


def _build_block_pairs(regions: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replicate unsplittable regions into (`low`, `high`) block pairs for a block nested-loop join.

    Anchored sets are already connected, so their blocks are paired only with unanchored blocks, which are numbered
    first. Each side of a pair gets its own bit in `marks`, so sets from the same block are compared only when that
    block is paired with itself.
    """
    n_unanchored_blocks = _blocks(F.col("loose_weight"), settings.region_bytes / 2)
    n_anchored_blocks = _blocks(
        F.col("weight") - F.col("loose_weight"), settings.region_bytes / 2
    )
    is_unanchored = F.col("anchor").isNull()
    set_hash = F.hash("fingerprint")
    other_block = F.col("other")
    own_block = F.when(is_unanchored, F.pmod(set_hash, n_unanchored_blocks)).otherwise(
        n_unanchored_blocks + F.pmod(set_hash, n_anchored_blocks)
    )
    side_bit = (
        F.when(own_block < other_block, 1 << _MAX_DEPTH)
        .when(own_block > other_block, 2 << _MAX_DEPTH)
        .otherwise(0)
    )
    replicated = regions.withColumn(
        "other",
        F.explode(
            index_range(
                F.when(
                    is_unanchored, n_unanchored_blocks + n_anchored_blocks
                ).otherwise(n_unanchored_blocks)
            )
        ),
    )
    return replicated.withColumns(
        {
            "low": F.least(own_block, other_block),
            "high": F.greatest(own_block, other_block),
            "marks": F.col("marks") + side_bit,
        }
    )


def _join_in_tasks(
    sets: DataFrame, keys: list[str], settings: JoinSettings
) -> DataFrame:
    def join_group(rows: pa.Table) -> pa.Table:
        space = SetSpace(rows, settings.threshold, settings.count_links)
        space.unite(np.flatnonzero(rows["anchor"].is_valid()))
        space.join(np.arange(len(rows)), rows["marks"].to_numpy())
        return pa.table(
            [rows["fingerprint"], space.ids, space.anchors, space.n_links],
            _JOIN_RESULT_SCHEMA.names,
        )

    return (
        sets.select(*keys, *_SET_COLUMNS, "marks", "anchor")
        .groupBy(*keys)
        .applyInArrow(join_group, _JOIN_RESULT_SCHEMA)
    )
