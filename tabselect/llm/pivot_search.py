"""Exact top-k inner product search with a pivot-distance index, based on iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to it, so a key range is an annulus around a pivot.
By the triangle inequality, the distance from a query to a vector is at least the difference between their distances
to the pivot, which bounds the score. The first pass scans the annuli near each query to get a score threshold. The
second probes only cells whose upper bound meets it, expanding outwards and inwards until the bound falls below it.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from tabselect.llm.shortlists import (
    TOLERANCE,
    TopKAccumulator,
    Vectors,
    squared_distances,
)
from tabselect.llm.vector_shards import (
    CellScan,
    CellDirectory,
    IndexLayout,
    VectorShards,
    filter_valid_vectors,
    count_closer_vectors,
)

ANNULUS_ROWS = 128


def score_upper_bound(
    query_norm: np.ndarray,
    pivot_distance: np.ndarray,
    pivot_dot: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a query's inner product with any vector in an annulus with norm at most ``max_norm``.

    ``pivot_distance`` is the query's distance to the pivot, and ``pivot_dot`` is its inner product with the pivot.
    """
    gap = np.maximum(
        np.maximum(inner_radius - pivot_distance, pivot_distance - outer_radius), 0
    )
    gap_bound = (query_norm**2 + max_norm**2 - gap**2) / 2
    ball_bound = np.minimum(
        pivot_dot + query_norm * outer_radius, query_norm * max_norm
    )
    return (
        np.minimum(gap_bound, ball_bound)
        + TOLERANCE * (query_norm + max_norm + outer_radius) ** 2
    )


def _pivot_distances(queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(queries, pivots))


class _Annuli:
    """A cell's vectors, sorted by distance to its pivot and split into annuli."""

    def __init__(self, pivot: np.ndarray, cell: Vectors):
        radii = np.linalg.norm(cell.reals - pivot, axis=1)
        annuli = np.array_split(np.argsort(radii), math.ceil(len(cell) / ANNULUS_ROWS))
        self._pivot = pivot
        self._members = [cell[annulus] for annulus in annuli]
        self._radii = np.array([radii[annulus[[0, -1]]] for annulus in annuli])

    def scan(self, top_k: TopKAccumulator, query_indices: np.ndarray) -> None:
        """Scan outwards, then inwards, from each query's annulus, pruning annuli whose bound is below its threshold."""
        queries = top_k.queries[query_indices]
        distance = np.linalg.norm(queries.reals - self._pivot, axis=1)
        pivot_dot = queries.reals @ self._pivot
        start_annulus = np.searchsorted(self._radii[:-1, 1], distance)

        outwards = ((i, start_annulus <= i) for i in range(len(self._members)))
        inwards = (
            (i, start_annulus > i) for i in reversed(range(len(self._members) - 1))
        )
        for i, is_active in chain(outwards, inwards):
            members = self._members[i]
            bound = score_upper_bound(
                queries.lengths,
                distance,
                pivot_dot,
                *self._radii[i],
                members.lengths.max()
            )
            top_k.offer_all(
                query_indices[is_active & (bound >= top_k.floors[query_indices])],
                members,
            )


class _ExactProbeStrategy:
    """Probes every cell whose score upper bound meets the query's current threshold."""

    def route(
        self, directory: CellDirectory, queries: Vectors, thresholds: np.ndarray
    ) -> np.ndarray:
        distance = _pivot_distances(queries.reals, directory.centres)[
            :, directory.centre
        ]
        pivot_dot = (queries.reals @ directory.centres.T)[:, directory.centre]
        cell_bounds = directory.inner, directory.outer, directory.longest
        return (
            score_upper_bound(
                queries.lengths[:, None], distance, pivot_dot, *cell_bounds
            )
            >= thresholds[:, None]
        )

    def prepare(self, pivot: np.ndarray, cell: Vectors) -> CellScan:
        return _Annuli(pivot, cell).scan


@dataclass(frozen=True)
class _NearestCellsStrategy(_ExactProbeStrategy):
    """Probes the cells nearest to the query's index key until they cover at least ``rows`` vectors."""

    rows: int

    def route(
        self, directory: CellDirectory, queries: Vectors, thresholds: np.ndarray
    ) -> np.ndarray:
        distance = _pivot_distances(queries.reals, directory.centres)[
            :, directory.centre
        ]
        gap = np.maximum(
            np.maximum(directory.inner - distance, distance - directory.outer), 0
        )
        return count_closer_vectors(-distance - gap, directory.size) < self.rows


@dataclass(frozen=True)
class PivotIndex:
    """An index for exact search. Scores are exact integers for integer vectors and doubles otherwise.

    Rows with a null id are excluded from both queries and candidates. So are vectors that are null or empty, differ
    from the most common dimension, would overflow an inner product, or contain a null, NaN or infinity. Duplicate
    ids count once. Use ``VectorShards.load`` to reopen an index that was built at a ``path``.
    """

    shards: VectorShards
    key: str = "vec_id"
    vector: str = "embedding"

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        layout: IndexLayout = IndexLayout(),
        path: str | None = None,
    ) -> "PivotIndex":
        """Index all valid rows. The layout affects how much data a search reads, but not its results."""
        return cls(
            VectorShards.build(
                filter_valid_vectors(vectors, key, vector), layout, path
            ),
            key,
            vector,
        )

    def search(
        self, queries: DataFrame, k: int = 10, exclude_own: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top matches per query by inner product, as ``query_id``, ``rank``, id and ``score``.

        Ties are broken by ascending id. ``exclude_own`` excludes the row with the query's own id. The result is
        empty if the index is empty or there are no queries.
        """
        passes = [
            _NearestCellsStrategy(max(ANNULUS_ROWS, 8 * k)),
            _ExactProbeStrategy(),
        ]
        hits = self.shards.search(
            filter_valid_vectors(queries, self.key, self.vector), passes, k, exclude_own
        )
        return hits.withColumnRenamed("id", self.key)
