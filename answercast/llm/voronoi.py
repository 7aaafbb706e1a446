"""Voronoi partitioning of sets by Jaccard distance, and a similarity self-join within a single task.

Each set's home region is that of its nearest pivot. If two sets within radius r have different home
regions, the triangle inequality puts each within 2r of the boundary between them. Sets in that window are
replicated to the higher-numbered region, so each region can be joined independently and recursively.

Most sets share no shingles with any pivot and would lie on every boundary. They are assigned to one outer
region, whose virtual last pivot is at distance 1/2 from every set, which keeps the distance a metric.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from answercast.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    unpack_binary,
)
from answercast.llm.shingles import SHINGLE_DTYPE

NUM_PIVOTS = 16

_OUTER_DISTANCE = 0.5
# Widen windows by this much so rounding errors cannot drop a set. Matching itself uses integer arithmetic.
_DISTANCE_TOLERANCE = 1e-9
# Partition only if at most this fraction of the pairs remains. Otherwise compare the sets pairwise.
_MAX_REMAINING_PAIR_RATIO = 0.9
_MARK_BITS = 63


class Region(NamedTuple):
    """Boolean masks over the partitioned sets: members of this region, and sets with a different home region."""

    is_member: np.ndarray
    is_guest: np.ndarray


class SetSpace:
    """The sets in one task, and the connected components formed by the matches found so far.

    Each row has `doc_id`, `n_shingles`, the `shared` shingles, and the number of `copies` the set represents.
    Unless `count_links` is set, sets already in the same component are not compared.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction, count_links: bool = False):
        self.ids, self._sizes, self._copies = (
            rows[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
        )
        self._overlaps = _OverlapIndex(*unpack_binary(rows["shared"], SHINGLE_DTYPE))
        self._shared = self._overlaps.sizes
        self._threshold = threshold
        self._radius = 1 - float(threshold) + _DISTANCE_TOLERANCE
        self._counts_links = count_links
        self._classes = np.arange(len(rows))
        self.n_links = np.zeros(len(rows), np.int64)

    @property
    def anchors(self) -> np.ndarray:
        """The id of the representative of each set's connected component."""
        return self.ids[self._classes]

    def compare(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distances from `query` to `candidates`, and a mask of the candidates that match."""
        overlap = self._overlaps.between(query, candidates)
        return 1 - overlap / (
            self._sizes[query] + self._sizes[candidates] - overlap
        ), self._suffices(overlap, query, candidates)

    def choose_pivots(self, members: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Greedily select pivots from the outer region of earlier pivots, and return them with a distance column each.

        A cluster of near-duplicates therefore gets one pivot: the member with the highest fraction of shared shingles.
        """
        shared_ratio = self._shared[members] / self._sizes[members]
        pivots = []
        distance_columns = []
        while len(pivots) < NUM_PIVOTS and shared_ratio.any():
            pivots.append(members[shared_ratio.argmax()])
            distances, is_match = self.compare(pivots[-1], members)
            self.unite(np.append(members[is_match], pivots[-1]))
            distance_columns.append(np.where(members == pivots[-1], 0, distances))
            shared_ratio[distance_columns[-1] <= _OUTER_DISTANCE] = 0
        return pivots, np.column_stack(distance_columns)

    def regions(self, distances: np.ndarray) -> list[Region]:
        """Return one region per pivot, followed by the outer region, given the distances to the pivots."""
        min_distance = distances.min(axis=1)
        outer_id = distances.shape[1]
        home_ids = np.where(
            min_distance <= _OUTER_DISTANCE, distances.argmin(axis=1), outer_id
        )
        window_limit = np.minimum(
            min_distance + 2 * self._radius, _OUTER_DISTANCE + self._radius
        )
        windows = [
            *(distances.T <= window_limit),
            min_distance >= _OUTER_DISTANCE - self._radius,
        ]
        return [
            Region(window & (home_ids <= region_id), home_ids != region_id)
            for region_id, window in enumerate(windows)
        ]

    def join(self, members: np.ndarray, replica_bits: np.ndarray) -> None:
        """Find matches among `members`, skipping pairs whose `replica_bits` overlap: another region handles those.

        Each partitioning level flags its replicas with a new bit, so every pair is checked in exactly one region.
        """
        if self._is_settled(members):
            return
        _, distances = self.choose_pivots(members)
        regions = self.regions(distances)
        next_bit = int(replica_bits.max()).bit_length()
        remaining_pair_ratio = (
            sum(int(region.is_member.sum()) ** 2 for region in regions)
            / len(members) ** 2
        )
        if remaining_pair_ratio <= _MAX_REMAINING_PAIR_RATIO and next_bit < _MARK_BITS:
            for is_member, is_replica in regions:
                self.join(
                    members[is_member],
                    (replica_bits | is_replica.astype(np.int64) << next_bit)[is_member],
                )
        elif not self._is_settled(members):
            self._join_directly(members, replica_bits, distances)

    def unite(self, members: np.ndarray) -> None:
        """Merge the connected components of `members`."""
        if not self._are_united(members):
            self._classes[np.isin(self._classes, self._classes[members])] = (
                self._classes[members[0]]
            )

    def _join_directly(
        self, members: np.ndarray, replica_bits: np.ndarray, distances: np.ndarray
    ) -> None:
        """Run a nested-loop join, pruning candidate pairs by set size and pivot distance."""
        for position, query in enumerate(members[:-1]):
            later_positions = (
                position
                + 1
                + np.flatnonzero(
                    replica_bits[position + 1 :] & replica_bits[position] == 0
                )
            )
            if not self._counts_links:
                later_positions = later_positions[
                    self._classes[members[later_positions]] != self._classes[query]
                ]
            candidates = members[
                later_positions[
                    (
                        np.abs(distances[later_positions] - distances[position])
                        <= self._radius
                    ).all(axis=1)
                ]
            ]
            candidates = candidates[
                self._suffices(
                    np.minimum(self._shared[query], self._shared[candidates]),
                    query,
                    candidates,
                )
            ]
            if len(candidates):
                matches = candidates[self.compare(query, candidates)[1]]
                self.unite(np.append(matches, query))
                self.n_links[query] += self._copies[matches].sum()
                self.n_links[matches] += self._copies[query]

    def _is_settled(self, members: np.ndarray) -> bool:
        return len(members) < 2 or (
            not self._counts_links and self._are_united(members)
        )

    def _suffices(
        self, overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[query] + self._sizes[candidates] - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _are_united(self, members: np.ndarray) -> bool:
        return (self._classes[members] == self._classes[members[:1]]).all()


class _OverlapIndex:
    """Index for intersection sizes. Each set is stored as a delta from the core: the shingles found in most sets.

    Near-duplicates therefore have short delta lists, regardless of text length.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        set_ids = offsets_to_segment_ids(offsets)
        is_core = np.bincount(shingle_ids) > len(self.sizes) / 2
        core_ids = np.flatnonzero(is_core)
        in_core = is_core[shingle_ids]
        is_missing = np.ones((len(self.sizes), len(core_ids)), bool)
        is_missing[set_ids[in_core], core_ids.searchsorted(shingle_ids[in_core])] = (
            False
        )
        missing_set_ids, missing_core_indices = np.nonzero(is_missing)

        delta_set_ids = np.concatenate([set_ids[~in_core], missing_set_ids])
        self._deviations = np.concatenate(
            [shingle_ids[~in_core], core_ids[missing_core_indices]]
        )[delta_set_ids.argsort(kind="stable")]
        self._lengths = np.bincount(delta_set_ids, minlength=len(self.sizes))
        self._starts = lengths_to_offsets(self._lengths)
        self._core_size = len(core_ids)
        self._absent = is_missing.sum(axis=1)
        self._is_marked = np.zeros(len(is_core), bool)

    def between(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_delta = self._deviations[self._starts[query] : self._starts[query + 1]]
        lengths = self._lengths[candidates]
        self._is_marked[query_delta] = True
        hits = self._is_marked[
            self._deviations[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._is_marked[query_delta] = False
        delta_overlap = np.diff(lengths_to_offsets(hits)[lengths_to_offsets(lengths)])
        return (
            self._core_size
            - self._absent[query]
            - self._absent[candidates]
            + delta_overlap
        )
