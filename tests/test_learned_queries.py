"""Check that model training queries cover every row and score close to the best single feature on held-out data."""

from math import sqrt

import numpy as np
import pytest

from tabselect.flights import PRE_DEPARTURE_FEATURES
from tabselect.operators.training import CLASSIFIERS
from tabselect.queries import models
from tabselect.queries import sql_parts as sql
from tests.comparison import best_single_feature_auc, connect, rows_by_key, pairwise_auc

PRE_DEPARTURE = list(PRE_DEPARTURE_FEATURES)


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def pair(tables):
    return {
        split: connect(tables).sql(f"WITH {sql.EXAMPLES} SELECT * FROM {split}").df()
        for split in ("train", "test")
    }


@pytest.fixture(scope="module")
def good_area(pair):
    """Return the minimum acceptable AUC, slightly below the best single-feature AUC on the test set."""
    return (
        best_single_feature_auc(pair["test"].y, pair["test"][sql.MODEL_FEATURES]) - 0.05
    )


def assert_metrics_match_counts(pdf) -> None:
    assert np.allclose(
        pdf.accuracy, (pdf.tp + pdf.tn) / (pdf.tp + pdf.fp + pdf.fn + pdf.tn)
    )
    assert np.allclose(pdf.precision, (pdf.tp / (pdf.tp + pdf.fp)).fillna(0))
    assert np.allclose(pdf.recall, pdf.tp / (pdf.tp + pdf.fn))
    assert np.allclose(pdf.f1_score, 2 * pdf.tp / (2 * pdf.tp + pdf.fp + pdf.fn))
    assert (pdf.tp + pdf.fn).nunique() == (pdf.fp + pdf.tn).nunique() == 1


@pytest.mark.parametrize(
    "query",
    [
        models.score_logistic_regression,
        models.score_decision_tree,
        models.score_random_forest,
        models.score_boosted_trees,
        models.score_linear_svm,
    ],
)
def test_scores_every_test_row_and_exceeds_min_auc(
    spark, tables, pair, good_area, query
):
    scored = query(spark, tables).toPandas()
    assert sorted(zip(scored.example_id, scored.cancelled)) == sorted(
        zip(pair["test"].example_id, pair["test"].y)
    )
    assert pairwise_auc(scored.cancelled, scored.score) > good_area


def test_logistic_loss_is_close_to_newton_method_optimum(spark, tables, pair):
    coefs = rows_by_key(
        models.logistic_coefficients(spark, tables), "term", "coefficient"
    )
    x = pair["train"][sql.MODEL_FEATURES].to_numpy(float)
    y = pair["train"].y.to_numpy()
    weights = np.where(y == 1, 1 - y.mean(), y.mean())

    def log_loss(margins):
        return np.average(np.logaddexp(0, (1 - 2 * y) * margins), weights=weights)

    basis, best_margins = np.linalg.qr(
        np.column_stack([x, np.ones(len(x))])
    ).Q, np.zeros(len(x))
    for _ in range(60):
        probabilities = (1 + np.tanh(best_margins / 2)) / 2
        hessian = basis.T * (weights * probabilities * (1 - probabilities)) @ basis
        step = (
            basis
            @ np.linalg.lstsq(hessian, basis.T @ (weights * (y - probabilities)))[0]
        )
        best_margins = min(
            (best_margins + step / 2**halvings for halvings in range(12)), key=log_loss
        )
    assert (
        log_loss(x @ [coefs[name] for name in sql.MODEL_FEATURES] + coefs["intercept"])
        < log_loss(best_margins) + 0.002
    )


def test_tree_root_and_boosting_losses_cover_all_rows(spark, tables, pair):
    root = rows_by_key(models.decision_tree_nodes(spark, tables), "node_id")[1]
    assert (root.n_rows, root.n_positive) == (len(pair["train"]), pair["train"].y.sum())
    losses = models.boosting_loss_by_round(spark, tables).toPandas()
    assert set(zip(losses.n_train, losses.n_test)) == {
        (len(pair["train"]), len(pair["test"]))
    }
    assert len(losses) == 20 and losses.train_loss.is_monotonic_decreasing


def test_tree_model_importances_cover_all_features(spark, tables):
    for _, group in (
        models.feature_importances(spark, tables).toPandas().groupby("classifier")
    ):
        assert sorted(group.feature) == sorted(
            sql.MODEL_FEATURES
        ) and group.importance.sum() == pytest.approx(1)


def test_folds_partition_training_rows_for_every_classifier(
    spark, tables, pair, good_area
):
    folds = models.cross_validate_classifiers(spark, tables).toPandas()
    totals = folds.groupby("classifier")[["held_out_ids", "held_out_rows"]].sum()
    assert totals.to_numpy().tolist() == [
        [pair["train"].example_id.nunique(), len(pair["train"])]
    ] * len(CLASSIFIERS)
    assert folds.mean_auc.min() > good_area


def test_only_best_depth_is_evaluated_on_test_set(spark, tables, good_area):
    results = models.tune_tree_depth(spark, tables).toPandas()
    assert (
        list(results.best)
        == list(results.test_auc.notna())
        == list(results.index == results.mean_auc.idxmax())
    )
    assert min(results.mean_auc.min(), results.test_auc.min()) > good_area


def encode_flight_table(tables_dir: str, table_name: str):
    """Load a flight table with label ``y``, fill missing features and apply the category codes from ``flights``."""
    connection = connect(tables_dir)
    codes = connection.sql(f"WITH {sql.FILLED}, {sql.CODES} SELECT * FROM codes").df()
    fill_exprs = f"{sql.each(sql.FILLED_STRING, sql.CATEGORICAL_COLUMNS)}, {sql.each(sql.FINITE_NUMBER, sql.NUMERIC_COLUMNS)}"
    pdf = connection.sql(
        f"SELECT * REPLACE ({fill_exprs}), {sql.FLIGHT_CLASS} AS y FROM {table_name}"
    ).df()
    for column, codebook in codes.groupby("column_name"):
        pdf[f"{column}_index"] = (
            pdf[column]
            .map(dict(zip(codebook.category, codebook.code)))
            .fillna(len(codebook))
        )
    return pdf


@pytest.fixture(scope="module")
def large_tables(data_dir):
    """Use a larger dataset: below 5,000 cancelled flights, noise decides whether a model beats its best feature."""
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def held_out_flights(large_tables):
    statement = f"SELECT row_id, {sql.FLIGHT_CLASS} AS y FROM flights WHERE {sql.uniform_hash('split', 'row_id')} >= 0.7"
    return connect(large_tables).sql(statement).df()
