"""Queries that evaluate the model runs in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from tabselect.flights import LABEL, MODEL, RUN
from tabselect.operators import evaluation
from tabselect.operators.cleaning import fill_strings
from tabselect.plans.modelling import calibration_job, publish_runs
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_table
from tabselect.sources.scratch import scratch_path

_RUN = ", ".join(RUN)
_SCORED = "scored AS (SELECT * FROM prediction_log WHERE cancelled IN (0, 1) AND NOT isnan(score))"
_THRESHOLDS = f"""{_SCORED},
thresholds AS (
    SELECT DISTINCT {_RUN}, score AS threshold,
        count(*) FILTER (cancelled = 1) OVER above AS tp, count(*) FILTER (cancelled = 0) OVER above AS fp,
        count(*) FILTER (cancelled = 1) OVER run AS positives, count(*) FILTER (cancelled = 0) OVER run AS negatives
    FROM scored WINDOW run AS (PARTITION BY {_RUN}), above AS (PARTITION BY {_RUN} ORDER BY score DESC))"""


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each run."""
    return evaluation.metrics(_read_prediction_log(spark, data_dir), LABEL, by=RUN)


RUN_METRICS_SQL = f"""
SELECT {_RUN}, {sql.CONFUSION_COUNTS}, {sql.METRICS} FROM prediction_log WHERE {sql.VALID_PREDICTION} GROUP BY {_RUN}"""


def metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per run and airline, to expose weak segments that overall metrics hide."""
    return evaluation.metrics(
        fill_strings(_read_prediction_log(spark, data_dir), columns=["airline"]),
        LABEL,
        by=[*RUN, "airline"],
    )


AIRLINE_METRICS_SQL = f"""
SELECT {_RUN}, coalesce(airline, 'unknown') AS airline, {sql.CONFUSION_COUNTS}, {sql.METRICS}
FROM prediction_log WHERE {sql.VALID_PREDICTION} GROUP BY {_RUN}, coalesce(airline, 'unknown')"""


def replace_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish confusion matrices in run order and return the final stored output: the latest matrix per model."""
    return publish_runs(
        _read_prediction_log(spark, data_dir),
        LABEL,
        MODEL,
        "run_no",
        scratch_path(spark, "confusion"),
    )


LATEST_MATRICES_SQL = f"""
SELECT {_RUN}, {sql.CONFUSION_COUNTS} FROM prediction_log WHERE {sql.VALID_PREDICTION} GROUP BY {_RUN}
QUALIFY run_no = max(run_no) OVER (PARTITION BY feature_set, classifier)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return evaluation.roc_auc(_read_prediction_log(spark, data_dir), LABEL, by=RUN)


ROC_AUC_SQL = f"WITH {_SCORED} {sql.auc_by_group('scored', _RUN, LABEL, 'score')}"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC using at most 1,000 bins, without sorting the scores."""
    return evaluation.binned_roc_auc(
        _read_prediction_log(spark, data_dir), LABEL, by=RUN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's true and false positive counts and rates at every threshold."""
    return evaluation.roc_curve(_read_prediction_log(spark, data_dir), LABEL, by=RUN)


ROC_CURVES_SQL = f"""
WITH {_THRESHOLDS}
SELECT {_RUN}, threshold, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
    fp / nullif(negatives, 0) AS false_positive_rate
FROM thresholds"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each run. The default performs poorly on imbalanced classes."""
    return evaluation.best_f1_threshold(
        _read_prediction_log(spark, data_dir), LABEL, by=RUN
    )


BEST_THRESHOLDS_SQL = f"""
WITH {_THRESHOLDS}
SELECT {_RUN}, threshold, 2 * tp / (tp + fp + positives) AS f1_score, tp, fp, positives - tp AS fn, negatives - fp AS tn
FROM thresholds WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY {_RUN} ORDER BY f1_score DESC, threshold DESC) = 1"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored row with its probability calibrated per run, and return the calibration steps."""
    return calibration_job(
        _read_prediction_log(spark, data_dir),
        LABEL,
        RUN,
        scratch_path(spark, "calibrated"),
    )


def rank_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's latest run within its feature set and flag whether it beats the always-negative baseline."""
    metrics_df = evaluation.evaluate(
        _read_prediction_log(spark, data_dir), LABEL, by=RUN
    )
    return evaluation.rank_latest_runs(
        metrics_df, within="feature_set", model="classifier", run="run_no"
    )


MODEL_RANKING_SQL = f"""
WITH {_SCORED},
latest AS (
    SELECT * FROM scored WHERE {sql.VALID_PREDICTION}
    QUALIFY run_no = max(run_no) OVER (PARTITION BY feature_set, classifier)),
shares AS (
    SELECT {_RUN}, avg(CAST(prediction = cancelled AS INTEGER)) AS accuracy, avg(1 - cancelled) AS baseline_accuracy
    FROM latest GROUP BY {_RUN})
SELECT {_RUN}, auc, accuracy, baseline_accuracy, accuracy > baseline_accuracy AS beats_baseline,
    CAST(row_number() OVER (PARTITION BY feature_set ORDER BY round(auc, 9) DESC NULLS LAST, classifier) AS INTEGER)
    AS model_rank
FROM ({sql.auc_by_group("latest", _RUN, LABEL, "score")}) JOIN shares USING ({_RUN})"""
