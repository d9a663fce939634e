from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tabselect.llm import adaptive_search, pivot_search, vector_shards
from tabselect.llm.adaptive_search import (
    AdaptiveIndex,
    DimensionScan,
    critical_norm_ratio,
)
from tabselect.llm.pivot_search import PivotIndex
from tabselect.llm.shortlists import TopKAccumulator, Vectors
from tabselect.llm.vector_shards import IndexLayout, VectorShards
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, fail_first_attempt, values
from tests.llm.brute_force import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns

SMALL_SHARDS = IndexLayout(centres=8, sample_rows=500, shard_bytes=40_000)


def table(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_small_table(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        ).repartition(3)
    )


def clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = 4 * rng.normal(size=(12, dimensions))
    return centroids[rng.integers(0, 12, count)] + rng.normal(size=(count, dimensions))


@pytest.mark.parametrize("kind", ["long", "double"])
def test_pivot_search_matches_brute_force_with_ties_and_skew(spark, kind):
    matrix = clustered_vectors(1, 3_000, 8)
    matrix = matrix.round().astype(int) if kind == "long" else matrix
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    query_ids = [*range(0, 3_000, 100), 1]
    vectors_df = table(spark, vectors.items(), kind)
    index = PivotIndex.build(fail_first_attempt(vectors_df), layout=SMALL_SHARDS)
    assert_same_rows(
        index.search(vectors_df.where(vectors_df.vec_id.isin(query_ids))).collect(),
        nearest_neighbours(vectors, query_ids, 10),
    )
    assert max(values(index.shards.rows.groupBy("shard").count(), "count")) < 800


def test_bounds_prune_cells_and_annuli_for_clustered_vectors(spark, monkeypatch):
    matrix = clustered_vectors(2, 4_000, 8)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = Vectors(np.arange(len(matrix)), matrix)
    directory = PivotIndex.build(
        table(spark, enumerate(matrix.tolist()))
    ).shards.directory
    score_thresholds = np.sort(matrix[:50] @ matrix.T)[:, -11]
    assert (
        pivot_search._ExactProbeStrategy()
        .route(directory, vectors[:50], score_thresholds)
        .mean()
        < 0.25
    )

    comparison_counts = []
    original_offer = TopKAccumulator.offer
    monkeypatch.setattr(
        TopKAccumulator,
        "offer",
        lambda *args: (comparison_counts.append(args[3].size), original_offer(*args)),
    )
    top_k = TopKAccumulator(vectors[:50], np.full(50, -inf), 10, exclude_own=True)
    pivot_search._ExactProbeStrategy().prepare(matrix[0], vectors)(top_k, np.arange(50))
    assert top_k.floors == pytest.approx(score_thresholds) and sum(
        comparison_counts
    ) < 0.8 * 50 * len(matrix)


def test_reloaded_index_returns_exact_integer_scores_beyond_double_precision(
    spark, tmp_path
):
    vectors = {vec_id: [2**30, vec_id % 3, 1] for vec_id in range(6)}
    vectors_df = table(spark, [*vectors.items(), (9, [2**40, 0, 0])], "long")
    PivotIndex.build(vectors_df, path=str(tmp_path / "index"))
    reloaded_index = PivotIndex(VectorShards.load(spark, str(tmp_path / "index")))
    assert_same_rows(
        reloaded_index.search(vectors_df, k=2).collect(),
        nearest_neighbours(vectors, list(vectors), 2),
    )


@pytest.mark.parametrize("index", [PivotIndex, AdaptiveIndex])
def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, index
):
    vectors = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-3.0, 0.5], 4: [0.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 2.0, 3.0],
        [1e200, 1.0],
    ]
    vectors_df = table(
        spark,
        [
            *vectors.items(),
            (1, [1.0, 2.0]),
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    if index is AdaptiveIndex:
        del vectors[4]
    built_index = (
        index.build(vectors_df)
        if index is PivotIndex
        else index.build(vectors_df).calibrated(1)
    )
    assert_same_rows(
        built_index.search(vectors_df).collect(),
        nearest_neighbours(vectors, list(vectors), 10),
    )


@pytest.mark.parametrize("index", [PivotIndex, AdaptiveIndex])
def test_empty_index_returns_no_results(spark, index):
    built_index = index.build(table(spark, []))
    built_index = built_index if index is PivotIndex else built_index.calibrated(5)
    assert built_index.search(table(spark, [(1, [1.0])])).collect() == []


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_adaptive_search_meets_recall_target_with_exact_scores_and_data_dependent_depth(
    spark, shape
):
    matrix = (
        clustered_vectors(3, 3_000, 40)
        if shape == "clustered"
        else np.random.default_rng(3).normal(size=(3_000, 40))
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    index = AdaptiveIndex.build(vectors_df).calibrated(k=20)
    actual = sorted(index.search(vectors_df.where("vec_id % 20 = 0")).collect())
    expected = nearest_neighbours(vectors, list(range(0, 3_000, 20)), 20)
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)

    assert [row[:2] for row in actual] == [
        row[:2] for row in expected
    ] and recall > 0.93
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], rel=1e-12
    )
    assert index.recall(vectors_df.where("vec_id % 20 = 0")) == recall
    assert index.depth < (600 if shape == "clustered" else 2_700)


def test_inverted_list_is_rotated_once_across_query_batches(monkeypatch):
    matrix = clustered_vectors(6, 200, 32)

    def make_batch(ids: range, is_query: bool) -> pa.RecordBatch:
        common_fields = {"centres": [0], "floor": -inf, "is_query": is_query}
        return pa.RecordBatch.from_pylist(
            [
                {"id": vec_id, "vector": matrix[vec_id], **common_fields}
                for vec_id in ids
            ]
        )

    rotated_sizes = []
    original_rotated = DimensionScan.rotated
    monkeypatch.setattr(
        DimensionScan,
        "rotated",
        lambda scan, vectors: (
            rotated_sizes.append(len(vectors)),
            original_rotated(scan, vectors),
        )[1],
    )
    strategy = adaptive_search._RangeProbeStrategy(
        0, inf, DimensionScan.of(32, 16, 0.002)
    )
    batches = [
        make_batch(range(200), False),
        *(make_batch(range(start, start + 4), True) for start in (0, 4, 8)),
    ]
    results = pa.Table.from_batches(
        vector_shards._search_shard(
            iter(batches), matrix[:1], strategy, 1, exclude_own=False
        )
    )
    assert rotated_sizes == [200, 4, 4, 4]
    assert [hits[0]["id"] for hits in results["hits"].to_pylist()] == (
        matrix[:12] @ matrix.T
    ).argmax(axis=1).tolist()


def test_dimension_scan_prunes_distant_candidates_early_and_retains_most_neighbours():
    rng = np.random.default_rng(4)
    squared_components = rng.normal(size=(200_000, 64)) ** 2
    norm_ratios = squared_components[:, :16].sum(axis=1) / squared_components.sum(
        axis=1
    )
    assert np.mean(norm_ratios > critical_norm_ratio(16, 64, 0.01)) == pytest.approx(
        0.01, rel=0.1
    )

    vectors = Vectors(np.arange(3_000), clustered_vectors(5, 3_000, 64))
    scan = DimensionScan.of(64, 16, 0.002)
    queries = vectors[:100]
    scores = queries.values @ vectors.values.T
    score_thresholds = np.sort(scores)[:, -20]
    estimates = scan.estimates(
        scan.rotated(queries), scan.rotated(vectors), score_thresholds
    )
    is_retained = np.isfinite(estimates)
    assert is_retained[scores >= score_thresholds[:, None]].mean() > 0.99 and estimates[
        is_retained
    ] == pytest.approx(scores[is_retained])
    first_block_scan = DimensionScan(scan.blocks[:1], scan.shares[:1])
    assert (
        np.isfinite(
            first_block_scan.estimates(
                scan.rotated(queries), scan.rotated(vectors), score_thresholds
            )
        ).mean()
        < 0.15
    )
