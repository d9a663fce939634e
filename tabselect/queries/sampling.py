"""Resampling and train/test split queries for the flights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tabselect.flights import (
    CORRELATION_FEATURES,
    EXAMPLE_KEY,
    FEATURE_SETS,
    FLIGHT_KEY,
    LABEL,
)
from tabselect.functions.columns import array_of
from tabselect.operators import sampling
from tabselect.operators.cleaning import encode_label
from tabselect.operators.selection import SELECTOR_SIZES, choose_features
from tabselect.plans.splitting import split_job
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_examples, read_labelled_flights, read_table
from tabselect.sources.scratch import scratch_path
from tabselect.sources.tables import write_parquet

BOOTSTRAP_FRACTION = 1.5


def _split_fixed_set(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    features = FEATURE_SETS[feature_set]
    flights = read_labelled_flights(spark, data_dir)
    summary_df = split_job(
        flights,
        {feature_set: features},
        scratch_path(spark, "split"),
        oversample_first=True,
    ).summary()
    return summary_df.select(
        FLIGHT_KEY, *features, LABEL, "input_rows", "train_copies", "test_copies"
    )


def split_chi_square_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample and split using the fixed chi-square feature set. Return train/test row counts per flight."""
    return _split_fixed_set(spark, data_dir, "chi_square")


def split_correlation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample and split using the fixed correlation feature set. Return train/test row counts per flight."""
    return _split_fixed_set(spark, data_dir, "correlation")


def split_ranked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample and split using the top features by Fisher score and by mean absolute difference."""
    flights = read_labelled_flights(spark, data_dir)
    feature_sets = choose_features(
        flights, {name: SELECTOR_SIZES[name] for name in ("fisher", "mad")}
    )
    summary_df = split_job(
        flights, feature_sets, scratch_path(spark, "split"), oversample_first=True
    ).summary()
    feature_set_structs = [
        struct(lit(name).alias("feature_set"), array_of(features).alias("features"))
        for name, features in feature_sets.items()
    ]
    return summary_df.select("*", inline(array(*feature_set_structs))).select(
        "feature_set", FLIGHT_KEY, "features", LABEL, "train_copies", "test_copies"
    )


def prepare_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first, then fit the categorical encoding and oversample on the training set only."""
    flights = read_labelled_flights(spark, data_dir)
    summary_df = split_job(
        flights, {"correlation": CORRELATION_FEATURES}, scratch_path(spark, "split")
    ).summary()
    return summary_df.select(
        FLIGHT_KEY, "side", *CORRELATION_FEATURES, LABEL, "input_rows", "copies"
    )


def resample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bootstrap sample 1.5 times the size of the input and return row counts per flight."""
    flights_df = read_table(spark, data_dir, "flights")
    sample_df = sampling.resample(flights_df, BOOTSTRAP_FRACTION, FLIGHT_KEY)
    saved_df = write_parquet(sample_df, scratch_path(spark, "sample"))
    return sampling.count_copies([FLIGHT_KEY], input_rows=flights_df, copies=saved_df)


def oversample_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample cancelled flights to balance the classes, write the result and return row counts per flight."""
    flights_df = encode_label(read_table(spark, data_dir, "flights"), LABEL)
    balanced_df = write_parquet(
        sampling.oversample(flights_df, LABEL, FLIGHT_KEY),
        scratch_path(spark, "balanced"),
    )
    return sampling.count_copies(
        [FLIGHT_KEY, LABEL], input_rows=flights_df, copies=balanced_df
    )


def keyed_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight a train/test split and fold by hashing its key, so any engine can reproduce them."""
    return sampling.assign_sides(
        read_table(spark, data_dir, "flights").select(FLIGHT_KEY), FLIGHT_KEY
    )


SIDES_AND_FOLDS_SQL = f"""
SELECT row_id, CASE WHEN {sql.uniform_hash("split", FLIGHT_KEY)} < 0.7 THEN 'train' ELSE 'test' END AS side,
    CASE WHEN side = 'train' THEN CAST(floor(5 * {sql.uniform_hash("fold", FLIGHT_KEY)}) AS INTEGER) END AS fold
FROM flights"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a class weight so that both classes contribute equally."""
    return sampling.class_weights(
        read_examples(spark, data_dir, "train").rows.select(EXAMPLE_KEY, LABEL), LABEL
    )


CLASS_WEIGHTS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT example_id, y AS cancelled, CASE WHEN y = 1 THEN 1 - avg(y) OVER () ELSE avg(y) OVER () END AS class_weight
FROM train"""
