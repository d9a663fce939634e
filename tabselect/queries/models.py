"""Queries that train, inspect and tune individual classifiers on the prepared train/test split."""

from pyspark.sql import DataFrame, SparkSession

from tabselect.flights import EXAMPLE_KEY, LABEL
from tabselect.operators import inspection
from tabselect.operators.evaluation import AUC_DECIMALS, roc_auc
from tabselect.operators.training import standard_candidates, train, train_all
from tabselect.operators.validation import cross_validate, grid_search
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_examples
from tabselect.sources.tables import create_small_table

SMOOTHING_GRID = (0.1, 1.0, 100.0, 10000.0)
DEPTH_GRID = (2, 5, 8)


def _score_test_rows(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    model = train(read_examples(spark, data_dir, "train"), classifier)
    return model.predict(read_examples(spark, data_dir, "test").rows).select(
        EXAMPLE_KEY, LABEL, "score", "prediction"
    )


def score_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's cancellation probability with class-weighted logistic regression."""
    return _score_test_rows(spark, data_dir, "logistic")


def score_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's cancellation probability with a decision tree."""
    return _score_test_rows(spark, data_dir, "tree")


def score_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's cancellation probability with a random forest."""
    return _score_test_rows(spark, data_dir, "forest")


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's cancellation probability with gradient-boosted trees."""
    return _score_test_rows(spark, data_dir, "gbt")


def score_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test flight's signed margin with a linear support vector classifier."""
    return _score_test_rows(spark, data_dir, "svm")


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's log-odds of cancellation with multinomial naive Bayes."""
    return _score_test_rows(spark, data_dir, "naive_bayes")


NAIVE_BAYES_SCORES_SQL = f"""
WITH {sql.EXAMPLES}, {sql.naive_bayes(sql.MODEL_FEATURES)}
SELECT *, CAST(score > 0 AS DOUBLE) AS prediction
FROM (SELECT example_id, y AS cancelled, {sql.log_odds(sql.MODEL_FEATURES)} AS score FROM test)"""


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes priors and weights for inspection or external scoring."""
    model = train(read_examples(spark, data_dir, "train"), "naive_bayes")
    return inspection.naive_bayes_weights(spark, model).withColumnRenamed(
        "class", LABEL
    )


NAIVE_BAYES_WEIGHTS_SQL = f"""
WITH {sql.EXAMPLES}, {sql.naive_bayes(sql.MODEL_FEATURES)}
SELECT y AS cancelled, unnest({sql.MODEL_FEATURES}) AS feature, log_prior, unnest(log_weights) AS log_weight
FROM bayes"""


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-weighted logistic regression coefficients on the original feature scales."""
    return inspection.coefficients(
        spark, train(read_examples(spark, data_dir, "train"), "logistic")
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's split rules, with the training row count at each node."""
    return inspection.tree_nodes(
        spark, train(read_examples(spark, data_dir, "train"), "tree")
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree, random forest and GBT feature importances, for comparison with the feature selectors."""
    models = train_all(
        read_examples(spark, data_dir, "train"),
        standard_candidates(["tree", "forest", "gbt"]),
    )
    return inspection.feature_importances(spark, models)


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss per boosting round, to show when additional trees stop helping."""
    train_table = read_examples(spark, data_dir, "train")
    return inspection.boosting_losses(
        train(train_table, "gbt"), train_table, read_examples(spark, data_dir, "test")
    )


def cross_validate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold ROC AUC for all six classifiers using five-fold cross-validation."""
    return cross_validate(
        read_examples(spark, data_dir, "train"), standard_candidates()
    )


def tune_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune naive Bayes smoothing with five-fold cross-validation. All fits share a single scan."""
    param_grid = [{"smoothing": smoothing} for smoothing in SMOOTHING_GRID]
    search = grid_search(
        read_examples(spark, data_dir, "train"),
        "naive_bayes",
        param_grid,
        decimals=AUC_DECIMALS,
    )
    rows = [
        (smoothing, search.mean_areas[i], i == search.best)
        for i, smoothing in enumerate(SMOOTHING_GRID)
    ]
    return create_small_table(
        spark, rows, "smoothing double, mean_auc double, best boolean"
    )


_CLASS_SUM = (
    "CAST(coalesce(sum({0}) FILTER (y = class AND fold <> held_out), 0) AS DOUBLE)"
)
SMOOTHING_SEARCH_SQL = f"""
WITH {sql.EXAMPLES},
folded AS (SELECT *, floor(5 * {sql.uniform_hash("fold", EXAMPLE_KEY)}) AS fold FROM train),
sums AS (
    SELECT held_out, class, [{sql.each(_CLASS_SUM, sql.MODEL_FEATURES)}] AS totals
    FROM (SELECT *, unnest([0, 1]) AS class FROM (SELECT *, unnest(range(5)) AS held_out FROM folded))
    GROUP BY held_out, class),
weights AS (
    SELECT held_out AS fold, class, smoothing,
        [ln((total + smoothing) / (list_sum(totals) + len(totals) * smoothing)) FOR total IN totals] AS logs
    FROM (SELECT *, unnest(CAST({list(SMOOTHING_GRID)} AS DOUBLE[])) AS smoothing FROM sums)),
contrasts AS (
    SELECT fold, smoothing, [one.logs[i] - zero.logs[i] FOR i IN generate_series(1, len(one.logs))] AS contrast
    FROM weights one JOIN weights zero USING (fold, smoothing) WHERE one.class = 1 AND zero.class = 0),
scored AS (
    SELECT smoothing, fold, y, list_dot_product([{", ".join(sql.MODEL_FEATURES)}], contrast) AS score
    FROM folded JOIN contrasts USING (fold))
SELECT smoothing, avg(auc) AS mean_auc,
    row_number() OVER (ORDER BY round(avg(auc), 9) DESC NULLS LAST, smoothing) = 1 AS best
FROM ({sql.auc_by_group("scored", "smoothing, fold", "y", "score")}) GROUP BY smoothing"""


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth with five-fold cross-validation, then refit the best model and evaluate it on the test set."""
    search = grid_search(
        read_examples(spark, data_dir, "train"),
        "tree",
        [{"maxDepth": depth} for depth in DEPTH_GRID],
    )
    test_auc = (
        roc_auc(
            search.model.predict(read_examples(spark, data_dir, "test").rows), LABEL
        )
        .first()
        .auc
    )
    rows = [
        (
            depth,
            search.mean_areas[i],
            i == search.best,
            test_auc if i == search.best else None,
        )
        for i, depth in enumerate(DEPTH_GRID)
    ]
    return create_small_table(
        spark, rows, "max_depth int, mean_auc double, best boolean, test_auc double"
    )
