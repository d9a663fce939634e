"""Queries that index categorical columns and assemble flight feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabselect.concurrency import run_concurrently
from tabselect.flights import FLIGHT_KEY, LABEL, MESSAGE_KEY
from tabselect.operators.encoding import (
    Codebook,
    Encoder,
    index_strings,
    slice_features,
)
from tabselect.operators.selection import SELECTOR_SIZES, choose_features
from tabselect.plans.encoding import encode_strictly, store_encoder
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_labelled_flights, read_table
from tabselect.sources.scratch import scratch_path


def _fit_flight_codebook(spark: SparkSession, data_dir: str, fill: bool) -> Codebook:
    flights = read_labelled_flights(spark, data_dir, fill)
    return Codebook.fit(flights.rows, flights.categories)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-to-code mapping for each categorical column, most frequent value first."""
    return _fit_flight_codebook(spark, data_dir, fill=True).table


CATEGORY_CODES_SQL = f"WITH {sql.FILLED}, {sql.CODES} SELECT * FROM codes"


def indexed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flight's categories as named index columns, for tools that expect a table rather than vectors."""
    flights = read_labelled_flights(spark, data_dir).categorical()
    return index_strings(flights.rows, flights.categories)


INDEXED_FLIGHTS_SQL = f"""
WITH {sql.FILLED}, {sql.CODES}
SELECT row_id, y AS cancelled, {sql.each("{0}_codes.code AS {0}_index", sql.CATEGORICAL_COLUMNS)}
FROM {sql.code_joins("filled")}"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flight as a full feature vector and a 0/1 label, using a saved, reusable encoder."""
    flights = read_labelled_flights(spark, data_dir)
    encoder = store_encoder(flights, scratch_path(spark, "encoder"))
    return encoder.vectors(flights.rows, keep=[FLIGHT_KEY, LABEL]).select(
        FLIGHT_KEY, "features", LABEL
    )


FEATURE_VECTORS_SQL = f"WITH {sql.FILLED}, {sql.VECTORS} SELECT row_id, features, y AS cancelled FROM vectors"


def selected_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight as a vector of the 30 features selected by chi-square, encoding only those features."""
    flights = read_labelled_flights(spark, data_dir)
    selected = choose_features(flights, {"chi_square": SELECTOR_SIZES["chi_square"]})[
        "chi_square"
    ]
    encoder = store_encoder(flights, scratch_path(spark, "encoder"), selected)
    vectors_df = encoder.vectors(
        flights.rows, keep=[FLIGHT_KEY, LABEL], output="selected_features"
    )
    return vectors_df.select(FLIGHT_KEY, "selected_features", LABEL)


SELECTED_VECTORS_SQL = f"""
WITH {sql.FILLED}, {sql.VECTORS}, {sql.CHI_SQUARE}, {sql.P_VALUES},
chosen AS (SELECT position FROM tests ORDER BY p_value, position LIMIT 30)
SELECT row_id, list_select(features, (SELECT list(position + 1 ORDER BY position) FROM chosen)) AS selected_features,
    y AS cancelled
FROM vectors"""


def vectors_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flight once and slice out one vector per selector, preserving feature order."""
    flights = read_labelled_flights(spark, data_dir)
    encoder, feature_sets = run_concurrently(
        spark, [lambda: Encoder.fit(flights), lambda: choose_features(flights)]
    )
    vectors_df = encoder.vectors(flights.rows, keep=[FLIGHT_KEY, LABEL])
    slices = [
        slice_features(
            col("features"),
            flights.features,
            sorted(selected, key=flights.features.index),
        ).alias(name)
        for name, selected in feature_sets.items()
    ]
    return vectors_df.select(FLIGHT_KEY, *slices, LABEL)


_SLICE = "list_select(features, (SELECT coalesce(list_sort(list(position + 1)), []) FROM flags WHERE by_{0})) AS {0}"
SELECTOR_VECTORS_SQL = f"""
WITH {sql.FILLED}, {sql.VECTORS}, {sql.CHI_SQUARE}, {sql.P_VALUES}, {sql.FEATURE_SCORES}, {sql.SELECTOR_FLAGS}
SELECT row_id, {sql.each(_SLICE, SELECTOR_SIZES)}, y AS cancelled FROM vectors"""


def encode_feed_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with a codebook fitted on historical flights, dropping rows with a null or unseen category."""
    codebook = _fit_flight_codebook(spark, data_dir, fill=False)
    return codebook.encode(
        read_table(spark, data_dir, "flight_feed").select(
            MESSAGE_KEY, *codebook.columns
        ),
        "skip",
    )


_UNFILLED_CODES = f"""
category_values AS (SELECT {sql.unpivot(sql.CATEGORICAL_COLUMNS, "column_name", "category")} FROM flights), {sql.CODES}"""

KNOWN_FEED_CODES_SQL = f"""
WITH {_UNFILLED_CODES}
SELECT message_id, {sql.each("{0}_codes.code AS {0}_index", sql.CATEGORICAL_COLUMNS)}
FROM {sql.code_joins("flight_feed")}
WHERE {sql.each("{0}_codes.code IS NOT NULL", sql.CATEGORICAL_COLUMNS, " AND ")}"""


def encode_feed_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with a saved encoder, keeping all rows. Unseen values map to one extra code per column."""
    encoder = store_encoder(
        read_labelled_flights(spark, data_dir).categorical(),
        scratch_path(spark, "encoder"),
    )
    encoded_df = encoder.columns(
        encoder.fill(read_table(spark, data_dir, "flight_feed")), keep=[MESSAGE_KEY]
    )
    return encoded_df.withColumn("unseen_columns", encoder.codebook.unseen_count())


_CODE_OR_UNSEEN_INDEX = "coalesce({0}_codes.code, (SELECT count(*) FROM codes WHERE column_name = '{0}')) AS {0}_index"
ALL_FEED_CODES_SQL = f"""
WITH {sql.FILLED}, {sql.CODES},
feed AS (SELECT message_id, {sql.each(sql.FILLED_STRING, sql.CATEGORICAL_COLUMNS)} FROM flight_feed)
SELECT message_id, {sql.each(_CODE_OR_UNSEEN_INDEX, sql.CATEGORICAL_COLUMNS)},
    {sql.each("CAST({0}_codes.code IS NULL AS INTEGER)", sql.CATEGORICAL_COLUMNS, " + ")} AS unseen_columns
FROM {sql.code_joins("feed")}"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all null or unseen values that prevent strict encoding of the flight feed."""
    codebook = _fit_flight_codebook(spark, data_dir, fill=False)
    unseen_df = encode_strictly(
        codebook,
        read_table(spark, data_dir, "flight_feed"),
        scratch_path(spark, "encoded"),
    )
    return unseen_df.withColumnRenamed("frequency", "feed_rows")


UNSEEN_CATEGORIES_SQL = f"""
WITH {_UNFILLED_CODES}
SELECT column_name, category, count(*) AS feed_rows
FROM (SELECT {sql.unpivot(sql.CATEGORICAL_COLUMNS, "column_name", "category")} FROM flight_feed)
ANTI JOIN codes USING (column_name, category)
GROUP BY column_name, category"""
