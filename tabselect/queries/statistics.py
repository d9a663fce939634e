"""Queries that measure how each feature relates to the label and to the other features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabselect.flights import FLIGHT_KEY, LABEL
from tabselect.functions.columns import name_at
from tabselect.operators import chi_square, moments
from tabselect.operators.cleaning import NUMBER_TYPES, clean
from tabselect.operators.correlation import label_correlations_by
from tabselect.operators.drift import population_stability
from tabselect.operators.profiling import null_counts
from tabselect.operators.roles import LabelledTable
from tabselect.operators.selection import feature_scores
from tabselect.plans.selection import correlation_matrix_job
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_labelled_flights, read_table
from tabselect.sources.scratch import scratch_path
from tabselect.sources.tables import write_parquet


def class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class mean and variance of each numeric feature, without imputing missing values."""
    raw_flights = read_labelled_flights(spark, data_dir, fill=False)
    return moments.class_moments(raw_flights).select(
        "feature",
        col("class").alias(LABEL),
        "n_values",
        "mean_value",
        "sample_variance",
    )


CLASS_MOMENTS_SQL = f"""
SELECT feature, y AS cancelled, count(value) FILTER (isfinite(value)) AS n_values,
    avg(value) FILTER (isfinite(value)) AS mean_value, var_samp(value) FILTER (isfinite(value)) AS sample_variance
FROM (SELECT {sql.FLIGHT_CLASS} AS y, {sql.unpivot(sql.NUMERIC_COLUMNS, "feature", "value")} FROM flights)
GROUP BY feature, y"""


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected cancellation counts for each value of every categorical column."""
    return chi_square.contingency_tables(read_labelled_flights(spark, data_dir))


CONTINGENCY_TABLES_SQL = f"""
WITH {sql.FILLED}
SELECT column_name, category, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
    count(*) * (SELECT avg(y) FROM filled) AS expected_positives
FROM category_values GROUP BY column_name, category"""


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's chi-square statistic, degrees of freedom and p-value against the label."""
    return chi_square.chi_square(read_labelled_flights(spark, data_dir)).drop(
        "position"
    )


CHI_SQUARE_TESTS_SQL = f"""
WITH {sql.FILLED}, {sql.VECTORS}, {sql.CHI_SQUARE}, {sql.P_VALUES}
SELECT feature, statistic, dof, p_value FROM tests"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the encoded features and the label."""
    matrix_df = correlation_matrix_job(
        read_labelled_flights(spark, data_dir), scratch_path(spark, "matrix")
    )
    return matrix_df.select("feature_a", "feature_b", "correlation")


CORRELATION_MATRIX_SQL = (
    f"WITH {sql.FILLED}, {sql.VECTORS}, {sql.MATRIX} SELECT * FROM matrix"
)


def flight_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's scores from all four selectors for comparison."""
    return feature_scores(read_labelled_flights(spark, data_dir)).drop("position")


FEATURE_SCORES_SQL = f"""
WITH {sql.FILLED}, {sql.VECTORS}, {sql.CHI_SQUARE}, {sql.P_VALUES}, {sql.FEATURE_SCORES}
SELECT * EXCLUDE (position) FROM scores"""


def fisher_scores_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Fisher scores per origin airport."""
    return moments.fisher_scores(read_labelled_flights(spark, data_dir), by=["origin"])


FISHER_SCORES_BY_ORIGIN_SQL = f"""
WITH {sql.FILLED}
SELECT origin, feature, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
    {sql.FISHER_SCORE} AS fisher_score
FROM number_values GROUP BY origin, feature HAVING fisher_score IS NOT NULL"""


def label_correlations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's monthly and overall correlation with the label."""
    return label_correlations_by(
        read_labelled_flights(spark, data_dir), ["flight_month"]
    )


MONTHLY_CORRELATIONS_SQL = f"""
WITH {sql.FILLED}
SELECT month AS flight_month, feature, n_rows, correlation, overall_correlation
FROM (
    SELECT month, feature, count(*) AS n_rows, {sql.CORRELATION} AS correlation
    FROM number_values GROUP BY month, feature)
JOIN (SELECT feature, {sql.CORRELATION} AS overall_correlation FROM number_values GROUP BY feature) USING (feature)"""

_ORDER_LINE_FEATURES = [
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
]


def score_features_of_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four feature scores on a non-flight table, ``lineitem``, using returns as the label."""
    lineitem_df = read_table(spark, data_dir, "lineitem").selectExpr(
        *_ORDER_LINE_FEATURES, "l_returnflag = 'R' AS returned"
    )
    return feature_scores(LabelledTable.of(lineitem_df, "returned")).selectExpr(
        "feature",
        "statistic AS chi_square",
        "dof",
        "correlation",
        "fisher_score",
        "mean_absolute_difference",
    )


ORDER_LINE_SCORES_SQL = f"""
WITH lines AS (
    SELECT {sql.each(sql.FINITE_NUMBER, _ORDER_LINE_FEATURES)}, CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END AS y
    FROM lineitem),
feature_values AS (SELECT y, {sql.unpivot(_ORDER_LINE_FEATURES, "feature", "value")} FROM lines), {sql.CHI_SQUARE}
SELECT feature, statistic AS chi_square, dof, correlation, fisher_score, mean_absolute_difference
FROM statistics JOIN (
    SELECT feature, {sql.CORRELATION} AS correlation, {sql.FISHER_SCORE} AS fisher_score,
        avg(abs(value - y)) AS mean_absolute_difference
    FROM feature_values GROUP BY feature) USING (feature)"""


def clean_and_score_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``lineitem``, treating only int and double as numeric. Return null counts and scores per column."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    numeric_types = NUMBER_TYPES["narrow"]
    cleaned_df = write_parquet(
        clean(lineitem_df, numeric_types), scratch_path(spark, "cleaned")
    )
    label = "l_returnflag"
    table = LabelledTable.of(
        cleaned_df.withColumn(label, col(label) == "R"), label, types=numeric_types
    )
    scores_df = feature_scores(table).withColumn("column_name", name_at(table.sources))
    nulls_before_df = null_counts(lineitem_df.drop(table.label)).withColumnRenamed(
        "null_rows", "nulls_before"
    )
    summary_df = nulls_before_df.join(null_counts(cleaned_df), "column_name").join(
        scores_df, "column_name", "left"
    )
    score_columns = "correlation", "fisher_score", "mean_absolute_difference"
    return summary_df.selectExpr(
        "column_name",
        "nulls_before - null_rows AS filled_rows",
        "null_rows",
        *score_columns,
    )


NARROW_TYPE_SCORES_SQL = f"""
WITH lines AS (
    SELECT {sql.each(sql.FINITE_NUMBER, _ORDER_LINE_FEATURES)}, {sql.FILLED_STRING.format("l_linestatus")},
        CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END AS y
    FROM lineitem),
codes AS (
    SELECT l_linestatus, row_number() OVER (ORDER BY count(*) DESC, l_linestatus) - 1 AS value FROM lines GROUP BY 1),
scores AS (
    SELECT column_name, {sql.CORRELATION} AS correlation, {sql.FISHER_SCORE} AS fisher_score,
        avg(abs(value - y)) AS mean_absolute_difference
    FROM (SELECT y, {sql.unpivot(_ORDER_LINE_FEATURES, "column_name", "value")} FROM lines) GROUP BY column_name
    UNION ALL SELECT 'l_linestatus', {sql.CORRELATION}, NULL, NULL FROM lines JOIN codes USING (l_linestatus)),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (l_returnflag))) FROM lineitem)
    ON COLUMNS(*) INTO NAME column_name VALUE found)
SELECT column_name, if(scores.column_name IS NULL, 0, found) AS filled_rows, found - filled_rows AS null_rows,
    correlation, fisher_score, mean_absolute_difference
FROM nulls LEFT JOIN scores USING (column_name)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training flights and the flight feed."""
    feed = LabelledTable.of(
        read_table(spark, data_dir, "flight_feed"), LABEL, FLIGHT_KEY
    )
    return population_stability(read_labelled_flights(spark, data_dir), feed)


_DECILES = ", ".join(
    f"min(value) FILTER (10 * at_most >= {decile} * total)" for decile in range(1, 10)
)
STABILITY_INDEXES_SQL = f"""
WITH both_tables AS (
    SELECT * REPLACE (false AS cancelled) FROM flights
    UNION ALL BY NAME SELECT * REPLACE (true AS cancelled) FROM flight_feed),
{sql.filled("both_tables")},
deciles AS (
    SELECT feature, [{_DECILES}] AS cuts
    FROM (
        SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS at_most,
            count(*) OVER (PARTITION BY feature) AS total
        FROM number_values WHERE y = 0)
    GROUP BY feature),
placed AS (
    SELECT feature, y, CAST(len([cut FOR cut IN cuts IF cut < value]) AS VARCHAR) AS bucket
    FROM number_values JOIN deciles USING (feature)
    UNION ALL
    SELECT column_name, y, if(min(y) OVER (PARTITION BY column_name, category) = 0, category, NULL)
    FROM category_values),
shares AS (
    SELECT feature, (sum(1 - y) + 0.5) / sum(sum(1 - y) + 0.5) OVER (PARTITION BY feature) AS p,
        (sum(y) + 0.5) / sum(sum(y) + 0.5) OVER (PARTITION BY feature) AS q
    FROM placed GROUP BY feature, bucket)
SELECT feature, count(*) AS buckets, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY feature"""
