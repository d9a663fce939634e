"""Queries that run a streaming job over all available data in a table and return its published output."""

from pyspark.sql import DataFrame, SparkSession

from tabselect.flights import FLIGHT_KEY, LABEL, MESSAGE_KEY, MODEL
from tabselect.operators.roles import LabelledTable
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_examples, table_path
from tabselect.sources.results import read_published
from tabselect.sources.scratch import scratch_path
from tabselect.streaming import feature_scores
from tabselect.streaming.class_balance import track_daily_balance
from tabselect.streaming.predictions import score_messages, track_daily_metrics
from tabselect.streaming.runtime import result_folder, stream_parquet


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "flight_feed"))


def _stream_labelled_feed(spark: SparkSession, data_dir: str) -> LabelledTable:
    return LabelledTable.of(
        _stream_feed(spark, data_dir), LABEL, MESSAGE_KEY, exclude=[FLIGHT_KEY]
    )


def stream_daily_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per flight date, using the latest message for each flight."""
    output_path = scratch_path(spark, "balance")
    track_daily_balance(
        _stream_feed(spark, data_dir),
        output_path,
        label=LABEL,
        day="flight_date",
        record_key=FLIGHT_KEY,
        message_key=MESSAGE_KEY,
        sent_at="sent_at",
    ).awaitTermination()
    schema = "flight_date date, positives bigint, negatives bigint, imbalance_ratio double, positive_share double"
    daily_balance_df = read_published(spark, result_folder(output_path), schema)
    return daily_balance_df.select(
        "flight_date", "positives", "negatives", "positive_share", "imbalance_ratio"
    )


DAILY_BALANCE_SQL = """
SELECT flight_date, count(*) FILTER (cancelled) AS positives, count(*) - positives AS negatives,
    positives / count(*) AS positive_share, negatives / nullif(positives, 0) AS imbalance_ratio
FROM (
    SELECT * FROM flight_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1)
GROUP BY flight_date"""


def stream_fisher_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by Fisher score over all feed messages processed so far."""
    output_path = scratch_path(spark, "fisher")
    feature_scores.track_fisher_scores(
        _stream_labelled_feed(spark, data_dir), output_path
    ).awaitTermination()
    return read_published(
        spark, result_folder(output_path), feature_scores.FISHER_SCHEMA
    )


FEED_FISHER_RANKING_SQL = f"WITH {sql.filled('flight_feed')} {sql.FISHER_RANKING}"


def stream_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's chi-square statistic over all feed messages processed so far."""
    output_path = scratch_path(spark, "chi_square")
    feature_scores.track_chi_square(
        _stream_labelled_feed(spark, data_dir), output_path
    ).awaitTermination()
    return read_published(
        spark, result_folder(output_path), feature_scores.CHI_SQUARE_SCHEMA
    )


FEED_CHI_SQUARE_SQL = f"""
WITH {sql.filled("flight_feed")},
feature_values AS (SELECT y, position, column_name || '_index' AS feature, category AS value FROM category_values),
{sql.CHI_SQUARE}
SELECT feature, categories, statistic, dof FROM statistics"""


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's cancellation log-odds using naive Bayes on features shared with the training set."""
    feed_df = _stream_feed(spark, data_dir)
    train = read_examples(spark, data_dir, "train")
    output_path = scratch_path(spark, "scores")
    score_messages(
        feed_df, train, "naive_bayes", output_path, MESSAGE_KEY, keep=[FLIGHT_KEY]
    ).awaitTermination()
    schema = "message_id bigint, row_id bigint, score double, prediction double"
    return read_published(spark, result_folder(output_path), schema, "parquet")


_SHARED_FEATURES = [name for name in sql.MODEL_FEATURES if name in sql.NUMERIC_COLUMNS]
FEED_SCORES_SQL = f"""
WITH {sql.EXAMPLES}, {sql.naive_bayes(_SHARED_FEATURES)},
feed AS (SELECT DISTINCT message_id, row_id, {sql.each(sql.SAFE_NUMBER, _SHARED_FEATURES)} FROM flight_feed)
SELECT *, CAST(score > 0 AS DOUBLE) AS prediction
FROM (SELECT message_id, row_id, {sql.log_odds(_SHARED_FEATURES)} AS score FROM feed)"""


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix and metrics from the prediction log."""
    predictions_df = stream_parquet(spark, table_path(data_dir, "prediction_log"))
    output_path = scratch_path(spark, "metrics")
    track_daily_metrics(
        predictions_df, output_path, LABEL, MODEL, "scored_at"
    ).awaitTermination()
    schema = """feature_set string, classifier string, score_date date, tp bigint, fp bigint, fn bigint, tn bigint,
        accuracy double, precision double, recall double, f1_score double"""
    return read_published(spark, result_folder(output_path), schema, "parquet")


DAILY_METRICS_SQL = f"""
SELECT feature_set, classifier, CAST(scored_at AS DATE) AS score_date, {sql.CONFUSION_COUNTS}, {sql.METRICS}
FROM prediction_log WHERE {sql.VALID_PREDICTION} GROUP BY feature_set, classifier, score_date"""
