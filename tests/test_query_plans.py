"""Check that physical plans scale: one column-pruned scan, no row-at-a-time Python UDFs and no cross joins."""

import re

import pytest
from tabselect.queries import (
    encoding,
    evaluation,
    models,
    profiling,
    sampling,
    selection,
    statistics,
)
from tests.comparison import executed_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)

    def get_validated_plan(query) -> str:
        plan = executed_plan(query(session, data_dir("sf0.001")))
        assert not [node for node in UNSCALABLE_OPERATORS if node in plan]
        return plan

    return get_validated_plan


def scanned_columns(plan: str) -> list[int]:
    return [
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.class_balance, 1),
        (profiling.approx_feature_cardinality, 57),
        (statistics.class_moments, 41),
        (statistics.contingency_tables, 18),
        (statistics.fisher_scores_by_origin, 42),
        (selection.class_mean_gap, 41),
        (evaluation.classification_metrics, 5),
        (evaluation.approx_roc_auc, 5),
    ],
)
def test_aggregates_use_single_pruned_scan_and_partial_aggregation(
    plan_of, query, columns
):
    plan = plan_of(query)
    assert scanned_columns(plan) == [columns]
    assert "partial_" in plan[: plan.index("FileScan")].rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "query",
    [
        profiling.sanitize_model_rows,
        encoding.feature_vectors,
        encoding.encode_feed_skip_unseen,
        sampling.keyed_split_and_folds,
        sampling.class_weights,
        models.score_naive_bayes,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_invalid_prediction_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[In\(cancelled, .*In\(prediction, ",
        plan_of(evaluation.classification_metrics),
    )


def test_filtering_on_score_does_not_reevaluate_model(plan_of):
    def filter_scores(spark, data_dir):
        return models.score_naive_bayes(spark, data_dir).where(
            "score > 0 AND prediction = 1"
        )

    assert (
        plan_of(filter_scores).count(" * ")
        == plan_of(models.score_naive_bayes).count(" * ")
        == 29
    )
