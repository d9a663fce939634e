"""Accumulate the top-k results for a batch of queries within a single task.

Matrix multiplication is fast, but its rounding error depends on a vector's position in the matrix. It is therefore
used only to prefilter candidates, with a tolerance. Every retained score is recomputed from the original pair of
vectors, so identical vectors always tie.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabselect.llm.batches import lengths_to_offsets

# Exceeds the floating-point error of any estimate or bound, relative to the norms of the vectors involved.
TOLERANCE = 1e-6

_ELEMENTS_PER_BATCH = 1 << 20


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


@dataclass(frozen=True)
class Vectors:
    """A batch of ids and their integer or double vectors, one vector per row."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dimensions: int) -> "Vectors":
        return cls(
            batch["id"].to_numpy(),
            pc.list_flatten(batch["vector"]).to_numpy().reshape(-1, dimensions),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[indices], self.values[indices])

    @cached_property
    def reals(self) -> np.ndarray:
        return np.asarray(self.values, float)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.reals, axis=1)


class TopKAccumulator:
    """Track each query's ``k`` highest inner products that meet its minimum score, breaking ties by smallest id.

    ``given_floors`` holds the initial minimum scores. ``floors`` rises to the k-th best score once a query has k hits.
    """

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, k: int, exclude_own: bool
    ):
        self.queries = queries
        self.given_floors = min_scores
        self.floors = min_scores.copy()
        self._k, self._exclude_own = k, exclude_own
        self._scores = np.zeros((len(queries), k), queries.values.dtype)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._counts = np.zeros(len(queries), np.int64)

    def offer_all(self, query_indices: np.ndarray, candidates: Vectors) -> None:
        """Score all candidates against the queries at ``query_indices`` and update their top-k results."""
        batch_size = max(_ELEMENTS_PER_BATCH // max(len(query_indices), 1), 1)
        for start in range(0, len(candidates) if len(query_indices) else 0, batch_size):
            batch = candidates[start : start + batch_size]
            self.offer(
                query_indices, batch, self.queries.reals[query_indices] @ batch.reals.T
            )

    def offer(
        self, query_indices: np.ndarray, candidates: Vectors, estimates: np.ndarray
    ) -> None:
        """Rescore and merge candidates whose estimated scores may reach the top k. An estimate of -inf excludes a pair."""
        if self._exclude_own:
            estimates[self.queries.ids[query_indices, None] == candidates.ids] = -np.inf
        tolerances = (
            TOLERANCE * self.queries.lengths[query_indices] * candidates.lengths.max()
        )
        thresholds = np.maximum(
            self.floors[query_indices] - tolerances, np.finfo(float).min
        )
        exceeds_k = np.count_nonzero(estimates >= thresholds[:, None], axis=1) > self._k
        if exceeds_k.any():
            thresholds[exceeds_k] = (
                np.partition(estimates[exceeds_k], -self._k)[:, -self._k]
                - tolerances[exceeds_k]
            )

        rows, columns = np.nonzero(estimates >= thresholds[:, None])
        batch_size = max(_ELEMENTS_PER_BATCH // candidates.values.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            indices = query_indices[rows[start : start + batch_size]]
            batch = candidates[columns[start : start + batch_size]]
            self._admit(
                indices,
                batch.ids,
                (self.queries.values[indices] * batch.values).sum(axis=1),
            )

    def to_batch(self) -> pa.RecordBatch:
        """Return ``id`` and ``hits`` for each query with at least one hit. A hit's ``cost`` is its negated score."""
        is_filled = np.arange(self._k) < self._counts[:, None]
        hits = pa.StructArray.from_arrays(
            [-self._scores[is_filled], self._ids[is_filled]], ["cost", "id"]
        )
        hit_lists = pa.ListArray.from_arrays(lengths_to_offsets(self._counts), hits)
        return pa.record_batch({"id": self.queries.ids, "hits": hit_lists}).filter(
            self._counts > 0
        )

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries, added_counts = np.unique(query_indices, return_counts=True)
        is_filled = np.arange(self._k) < self._counts[updated_queries, None]
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, self._counts[updated_queries])]
        )
        ids = np.concatenate([ids, self._ids[updated_queries][is_filled]])
        scores = np.concatenate([scores, self._scores[updated_queries][is_filled]])

        total_counts = self._counts[updated_queries] + added_counts
        ranks = np.arange(len(query_indices)) - np.repeat(
            lengths_to_offsets(total_counts)[:-1], total_counts
        )
        top_k_indices = np.lexsort((ids, -scores, query_indices))[ranks < self._k]
        slots = query_indices[top_k_indices], ranks[ranks < self._k]
        self._ids[slots], self._scores[slots] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )
        self._counts[updated_queries] = np.minimum(total_counts, self._k)
        full_queries = updated_queries[total_counts >= self._k]
        self.floors[full_queries] = np.maximum(
            self.floors[full_queries], self._scores[full_queries, -1]
        )
