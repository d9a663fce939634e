from math import inf, nan

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabselect.operators import evaluation, ordering
from tabselect.operators.evaluation import METRICS
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, rows_by_key, pairwise_auc

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.3, 0.2, 0.1]
SCHEMA = "y int, score double, prediction double"


@pytest.fixture(scope="module")
def sound(spark):
    return create_small_table(
        spark,
        [(y, score, float(score > 0.5)) for y, score in zip(LABELS, SCORES)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def scored(spark, sound):
    invalid_rows = [(None, 0.5, 1.0), (2, 0.5, 0.0), (1, None, None), (0, nan, 0.5)]
    return sound.union(create_small_table(spark, invalid_rows, SCHEMA))


def test_evaluate_returns_expected_metrics(scored):
    expected = (19 / 24, 0.7, 0.6, 0.75, 2 / 3, 3, 2, 1, 4)
    assert tuple(evaluation.evaluate(scored, "y").first()) == pytest.approx(expected)


def test_metrics_match_mllib(sound):
    metric_names = ("accuracy", "precisionByLabel", "recallByLabel", "fMeasureByLabel")
    evaluator = MulticlassClassificationEvaluator(labelCol="y", metricLabel=1)
    expected = [evaluator.setMetricName(name).evaluate(sound) for name in metric_names]
    assert list(
        evaluation.metrics(sound, "y").select(*METRICS).first()
    ) == pytest.approx(expected)


def test_metrics_handle_large_counts_and_no_positives(spark):
    counts_df = create_small_table(
        spark,
        [(1_416_647, 303, 16, 1_415_887), (0, 0, 0, 5)],
        "tp long, fp long, fn long, tn long",
    )
    large_count_metrics, all_negative_metrics = (
        evaluation.with_metrics(counts_df).select(*METRICS).collect()
    )
    expected = (
        0.999887392674452,
        0.999786160414976,
        0.999988705853121,
        0.999887422876730,
    )
    assert tuple(large_count_metrics) == pytest.approx(expected, abs=1e-15)
    assert tuple(all_negative_metrics) == (1, 0, 0, 0)


def test_roc_curve_has_one_point_per_distinct_score(scored):
    expected = []
    for threshold in set(SCORES):
        labels = [y for y, score in zip(LABELS, SCORES) if score >= threshold]
        expected.append(
            (
                threshold,
                labels.count(1),
                labels.count(0),
                labels.count(1) / 4,
                labels.count(0) / 6,
            )
        )
    assert_same_rows(evaluation.roc_curve(scored, "y").collect(), expected)


def test_best_f1_threshold_breaks_ties_by_highest_threshold(spark):
    df = create_small_table(
        spark, [(1, 4.0), (0, 3.0), (0, 2.0), (1, 1.0)], "y int, score double"
    )
    assert_same_rows(
        evaluation.best_f1_threshold(df, "y").collect(), [(4.0, 2 / 3, 1, 0, 1, 2)]
    )
    assert evaluation.best_f1_threshold(df.where("y = 0"), "y").isEmpty()


@pytest.fixture(scope="module")
def awkward_runs(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(6000) < 0.1).astype(int)
    margins = rng.normal(size=6000) + labels
    runs = {
        "margin": margins * 1e6,
        "heaped": 1 / (1 + np.exp(-60 * margins)),
        "coarse": margins.round(),
        "infinite": np.where(abs(margins) > 1, margins * inf, margins * 0.0),
    }
    rows = [
        (name, y, score)
        for name, scores in runs.items()
        for y, score in zip(labels.tolist(), scores.tolist())
    ]
    df = create_small_table(
        spark, [*rows, (None, 1, 0.5)], "run string, y int, score double"
    )
    return df, {name: pairwise_auc(labels, scores) for name, scores in runs.items()} | {
        None: None
    }


@pytest.mark.parametrize("rows_per_task", [1000, 100_000], ids=["sliced", "whole"])
def test_roc_auc_matches_pairwise_auc(awkward_runs, monkeypatch, rows_per_task):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    df, expected = awkward_runs
    assert rows_by_key(
        evaluation.roc_auc(df, "y", by=["run"]), "run", "auc"
    ) == pytest.approx(expected, abs=1e-12)


def test_binned_auc_is_within_error_bound_with_exact_class_counts(awkward_runs):
    df, expected = awkward_runs
    binned = rows_by_key(evaluation.binned_roc_auc(df, "y", by=["run"]), "run")
    assert {run: row.auc for run, row in binned.items()} == pytest.approx(
        expected, abs=0.004
    )
    assert binned["coarse"].positives + binned["coarse"].negatives == 6000
    assert (binned[None].positives, binned[None].negatives) == (1, 0)


def test_ranks_only_latest_run_per_model(spark):
    runs = [
        ("a", 1, 0.99, 9, 0),
        ("a", 2, 0.6, 1, 1),
        ("b", 1, None, 0, 0),
        ("c", 7, 0.6 + 1e-12, 2, 1),
    ]
    results_df = create_small_table(
        spark, runs, "model string, run int, auc double, tp int, fp int"
    )
    results_df = evaluation.with_metrics(
        results_df.selectExpr("*", "'all' AS family", "1 AS fn", "10 AS tn")
    )
    ranked_df = evaluation.rank_latest_runs(results_df, "family", "model", "run")
    assert_same_rows(
        ranked_df.select("model", "run", "beats_baseline", "model_rank").collect(),
        [("a", 2, False, 1), ("c", 7, True, 2), ("b", 1, False, 3)],
    )
