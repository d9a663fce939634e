"""Check that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabselect.queries import (
    encoding,
    evaluation,
    models,
    profiling,
    sampling,
    selection,
    statistics,
    streams,
)
from tests.comparison import assert_matches_sql

STATEMENTS = {
    profiling.clean_flights: profiling.CLEANED_FLIGHTS_SQL,
    profiling.validate_csv_lines: profiling.INVALID_LINES_SQL,
    profiling.column_roles: profiling.COLUMN_ROLES_SQL,
    profiling.missing_values_by_class: profiling.MISSING_VALUES_SQL,
    profiling.sanitize_model_rows: profiling.SANITIZED_ROWS_SQL,
    profiling.sanitizing_changes: profiling.SANITIZING_CHANGES_SQL,
    profiling.class_balance: profiling.CLASS_BALANCE_SQL,
    profiling.label_leak_scan: profiling.LABEL_LEAKS_SQL,
    profiling.train_test_overlap: profiling.OVERLAP_SQL,
    encoding.category_codes: encoding.CATEGORY_CODES_SQL,
    encoding.indexed_flights: encoding.INDEXED_FLIGHTS_SQL,
    encoding.feature_vectors: encoding.FEATURE_VECTORS_SQL,
    encoding.selected_feature_vectors: encoding.SELECTED_VECTORS_SQL,
    encoding.vectors_by_selector: encoding.SELECTOR_VECTORS_SQL,
    encoding.encode_feed_skip_unseen: encoding.KNOWN_FEED_CODES_SQL,
    encoding.encode_feed_keep_unseen: encoding.ALL_FEED_CODES_SQL,
    encoding.unseen_categories: encoding.UNSEEN_CATEGORIES_SQL,
    statistics.class_moments: statistics.CLASS_MOMENTS_SQL,
    statistics.contingency_tables: statistics.CONTINGENCY_TABLES_SQL,
    statistics.chi_square_tests: statistics.CHI_SQUARE_TESTS_SQL,
    statistics.correlation_matrix: statistics.CORRELATION_MATRIX_SQL,
    statistics.flight_feature_scores: statistics.FEATURE_SCORES_SQL,
    statistics.fisher_scores_by_origin: statistics.FISHER_SCORES_BY_ORIGIN_SQL,
    statistics.label_correlations_by_month: statistics.MONTHLY_CORRELATIONS_SQL,
    statistics.score_features_of_any_table: statistics.ORDER_LINE_SCORES_SQL,
    statistics.clean_and_score_narrow_types: statistics.NARROW_TYPE_SCORES_SQL,
    statistics.feature_drift: statistics.STABILITY_INDEXES_SQL,
    selection.select_by_chi_square: selection.CHI_SQUARE_SELECTION_SQL,
    selection.chi_square_by_strength: selection.STRONGEST_FEATURES_SQL,
    selection.select_by_correlation: selection.CORRELATION_SELECTION_SQL,
    selection.rank_by_fisher_score: selection.FISHER_RANKING_SQL,
    selection.rank_by_mean_abs_difference: selection.LABEL_DISTANCE_RANKING_SQL,
    selection.class_mean_gap: selection.MEAN_GAP_RANKING_SQL,
    selection.drop_redundant_features: selection.REDUNDANT_FEATURES_SQL,
    selection.selector_agreement: selection.SELECTOR_AGREEMENT_SQL,
    sampling.keyed_split_and_folds: sampling.SIDES_AND_FOLDS_SQL,
    sampling.class_weights: sampling.CLASS_WEIGHTS_SQL,
    models.score_naive_bayes: models.NAIVE_BAYES_SCORES_SQL,
    models.naive_bayes_model: models.NAIVE_BAYES_WEIGHTS_SQL,
    models.tune_naive_bayes: models.SMOOTHING_SEARCH_SQL,
    evaluation.classification_metrics: evaluation.RUN_METRICS_SQL,
    evaluation.metrics_by_airline: evaluation.AIRLINE_METRICS_SQL,
    evaluation.replace_model_outputs: evaluation.LATEST_MATRICES_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVES_SQL,
    evaluation.best_f1_threshold: evaluation.BEST_THRESHOLDS_SQL,
    evaluation.rank_logged_models: evaluation.MODEL_RANKING_SQL,
    streams.stream_daily_class_balance: streams.DAILY_BALANCE_SQL,
    streams.stream_fisher_scores: streams.FEED_FISHER_RANKING_SQL,
    streams.stream_chi_square: streams.FEED_CHI_SQUARE_SQL,
    streams.stream_score_feed: streams.FEED_SCORES_SQL,
    streams.stream_daily_model_metrics: streams.DAILY_METRICS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the comparisons for all selected tests concurrently, since one small query leaves most cores idle."""

    def compare(query, tables):
        assert_matches_sql(
            query(spark.newSession(), data_dir(tables)),
            STATEMENTS[query],
            data_dir(tables),
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
