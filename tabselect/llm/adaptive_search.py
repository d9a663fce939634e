"""Approximate nearest neighbour search with adaptive dimension sampling, based on ADSampling (Gao and Long, 2023).

Vectors are assigned to inverted lists by nearest centroid, and a query probes the lists of its top centroids.
Within a list, vectors are randomly rotated and scanned in blocks of dimensions. After rotation, the fraction of a
squared distance in the leading dimensions follows a known beta distribution. After each block, a hypothesis test
prunes candidates whose partial distance is too unlikely for a true neighbour. The remaining candidates are
rescored exactly on the original vectors.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, exists, lit

from tabselect.functions.columns import column
from tabselect.llm.samples import bounded_sample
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
from tabselect.sources.scratch import materialize, scratch_scope

_PAIRS_PER_BATCH = 1 << 18
_FIRST_PASS_FRACTION = 1 / 8
# Below this fraction of active pairs, gathering each pair's block is faster than a dense matrix multiplication.
_SPARSE_FRACTION = 1 / 16
_GRID_POINTS = 100_000


def critical_norm_ratio(
    prefix_dims: int, dimensions: int, significance: float
) -> float:
    """Return the squared-norm fraction that ``prefix_dims`` random coordinates exceed with the given probability."""
    # Substituting x = sin^2(angle) gives the beta variable a bounded density.
    angles = (np.arange(_GRID_POINTS) + 0.5) * (math.pi / 2 / _GRID_POINTS)
    log_density = (prefix_dims - 1) * np.log(np.sin(angles)) + (
        dimensions - prefix_dims - 1
    ) * np.log(np.cos(angles))
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )


@dataclass(frozen=True)
class Rotated:
    """Rotated vectors split into column blocks, with their norms."""

    blocks: list[np.ndarray]
    lengths: np.ndarray

    def __getitem__(self, rows: slice) -> "Rotated":
        return Rotated([block[rows] for block in self.blocks], self.lengths[rows])


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation matrix split into column blocks, with the critical norm ratio after each block."""

    blocks: tuple[np.ndarray, ...]
    shares: tuple[float, ...]

    @classmethod
    def of(
        cls, dimensions: int, block_columns: int, significance: float
    ) -> "DimensionScan":
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dimensions, dimensions))
        )
        boundaries = [*range(0, dimensions, block_columns), dimensions]
        ratios = [
            critical_norm_ratio(prefix_dims, dimensions, significance)
            for prefix_dims in boundaries[1:-1]
        ]
        return cls(
            tuple(
                rotation[:, start:stop].copy() for start, stop in pairwise(boundaries)
            ),
            (*ratios, 1.0),
        )

    def rotated(self, vectors: Vectors) -> Rotated:
        return Rotated(
            [vectors.reals @ block for block in self.blocks], vectors.lengths
        )

    def estimates(
        self, queries: Rotated, candidates: Rotated, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of each query-candidate pair, or negative infinity for pruned pairs."""
        squared_norm_sums = queries.lengths[:, None] ** 2 + candidates.lengths**2
        # A pair meets the score threshold if and only if its squared distance is within this bound.
        max_distances = (1 + TOLERANCE) * squared_norm_sums - 2 * thresholds[:, None]
        distances = np.zeros(max_distances.shape)
        active = np.ones(max_distances.shape, bool)
        for query_block, candidate_block, ratio in zip(
            queries.blocks, candidates.blocks, self.shares
        ):
            if np.count_nonzero(active) > _SPARSE_FRACTION * active.size:
                distances += squared_distances(query_block, candidate_block)
                active &= distances <= ratio * max_distances
            else:
                pairs = np.nonzero(active)
                distances[pairs] += (
                    (query_block[pairs[0]] - candidate_block[pairs[1]]) ** 2
                ).sum(axis=1)
                active[pairs] = distances[pairs] <= ratio * max_distances[pairs]
        return np.where(active, (squared_norm_sums - distances) / 2, -np.inf)


def _probe_offsets(directory: CellDirectory, queries: np.ndarray) -> np.ndarray:
    """For each query and inverted list, count the vectors in the lists that the query probes earlier."""
    list_sizes = np.bincount(
        directory.centre, directory.size, len(directory.centres)
    ).astype(np.int64)
    return count_closer_vectors(queries @ directory.centres.T, list_sizes)


@dataclass(frozen=True)
class _RangeProbeStrategy:
    """Probes the inverted lists whose vector offset in a query's probe order is in ``[start, stop)``.

    Without a ``dimension_scan``, the lists are scanned exhaustively.
    """

    start: float
    stop: float
    dimension_scan: DimensionScan | None = None

    def route(
        self, directory: CellDirectory, queries: Vectors, thresholds: np.ndarray
    ) -> np.ndarray:
        offsets = _probe_offsets(directory, queries.reals)[:, directory.centre]
        return (self.start <= offsets) & (offsets < self.stop)

    def prepare(self, centroid: np.ndarray, cell: Vectors) -> CellScan:
        if self.dimension_scan is None:
            return lambda top_k, query_indices: top_k.offer_all(query_indices, cell)
        rotated = self.dimension_scan.rotated(cell)

        def scan(top_k: TopKAccumulator, query_indices: np.ndarray) -> None:
            # Use the previous pass's thresholds so that the result does not depend on how lists are sharded.
            queries = self.dimension_scan.rotated(top_k.queries[query_indices])
            thresholds = top_k.given_floors[query_indices]
            batch_size = max(_PAIRS_PER_BATCH // len(query_indices), 1)
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(cell), batch_size)
            ):
                top_k.offer(
                    query_indices,
                    cell[batch],
                    self.dimension_scan.estimates(queries, rotated[batch], thresholds),
                )

        return scan


_BRUTE_FORCE = _RangeProbeStrategy(0, math.inf)


@dataclass(frozen=True)
class AdaptiveIndex:
    """An index for approximate maximum inner product search, in double precision.

    A query probes inverted lists until they cover ``depth`` vectors. Each test prunes a true neighbour with
    probability at most ``significance``. Rows with a null id are excluded from both queries and candidates, as are
    vectors that are null, zero, differ from the most common dimension, or contain a null, NaN or infinity.
    Rows are deduplicated by id. Use ``VectorShards.load`` to reload an index that was built at a ``path``.
    """

    shards: VectorShards
    key: str = "vec_id"
    vector: str = "embedding"
    depth: float = math.inf
    block_columns: int = 16
    significance: float = 0.002

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        layout: IndexLayout = IndexLayout(),
        path: str | None = None,
    ) -> "AdaptiveIndex":
        """Index all valid rows. Searches probe every list until the index is tuned with ``calibrated``."""
        return cls(
            VectorShards.build(
                _filter_nonzero_vectors(vectors, key_col, vector_col), layout, path
            ),
            key_col,
            vector_col,
        )

    @scratch_scope()
    def calibrated(
        self, k: int, target_recall: float = 0.97, sample_size: int = 256
    ) -> "AdaptiveIndex":
        """Return the index with the minimum depth at which the probed lists reach ``target_recall`` at ``k``.

        Ground truth is computed by brute force over all rows, using at most ``sample_size`` indexed vectors as queries.
        """
        rows = self.shards.rows
        directory = self.shards.directory
        sample_df = materialize(
            bounded_sample(
                rows.select("id", "vector"), self.shards.size, sample_size, "recall"
            )
        )
        ground_truth_df = self.shards.search(
            sample_df, [_BRUTE_FORCE], k, exclude_own=True
        )
        assignments = (
            rows.join(broadcast(ground_truth_df), "id")
            .select("query_id", "centre")
            .toArrow()
        )
        if not len(assignments):
            return self
        queries = Vectors.of(
            sample_df.toArrow().sort_by("id"), directory.centres.shape[1]
        )
        indices = (
            np.searchsorted(queries.ids, assignments["query_id"].to_numpy()),
            assignments["centre"].to_numpy(),
        )
        neighbour_offsets = _probe_offsets(directory, queries.reals)[indices]
        return replace(
            self,
            depth=int(np.quantile(neighbour_offsets, target_recall, method="higher"))
            + 1,
        )

    def search(
        self, queries: DataFrame, k: int = 20, exclude_own: bool = True
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, id, ``score``.

        Scores are exact, and ties are broken by ascending id. ``exclude_own`` excludes the row with the same id as
        the query. The result is empty if the index is empty or there are no queries.
        """
        initial_depth = max(
            k + 1, min(self.depth, self.shards.size) * _FIRST_PASS_FRACTION
        )
        scan = DimensionScan.of(
            self.shards.directory.centres.shape[1],
            self.block_columns,
            self.significance,
        )
        return self._search(
            queries,
            [
                _RangeProbeStrategy(0, initial_depth),
                _RangeProbeStrategy(initial_depth, self.depth, scan),
            ],
            k,
            exclude_own,
        )

    @scratch_scope()
    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return recall at ``k`` against brute-force search, or 1 if there are no true neighbours."""
        results_df = self.search(queries, k).select(
            "query_id", self.key, lit(1).alias("is_found")
        )
        ground_truth_df = self._search(
            queries, [_BRUTE_FORCE], k, exclude_own=True
        ).join(results_df, ["query_id", self.key], "left")
        hits, total = ground_truth_df.agg(count("is_found"), count("*")).first()
        return hits / total if total else 1.0

    def _search(
        self,
        queries: DataFrame,
        passes: list[_RangeProbeStrategy],
        k: int,
        exclude_own: bool,
    ) -> DataFrame:
        hits = self.shards.search(
            _filter_nonzero_vectors(queries, self.key, self.vector),
            passes,
            k,
            exclude_own,
        )
        return hits.withColumnRenamed("id", self.key)


def _filter_nonzero_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        column(key_col).alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    return filter_valid_vectors(
        vectors_df.where(exists("vector", lambda x: x != 0)), "id", "vector"
    )
