"""Feature ranking and selection queries for the flights table."""

from pyspark.sql import DataFrame, SparkSession

from tabselect.operators import selection
from tabselect.operators.chi_square import chi_square
from tabselect.operators.correlation import feature_correlations
from tabselect.operators.moments import numeric_scores
from tabselect.plans import selection as jobs
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_labelled_flights
from tabselect.sources.scratch import materialize, scratch_path

_TESTS = f"{sql.FILLED}, {sql.VECTORS}, {sql.CHI_SQUARE}, {sql.P_VALUES}"
_CORRELATION_RANKS = f"""{sql.FILLED}, {sql.VECTORS},
ranks AS (
    SELECT feature, correlation, abs(correlation) AS abs_correlation,
        CAST(row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, position) AS INTEGER)
        AS feature_rank
    FROM (SELECT position, feature, {sql.CORRELATION} AS correlation FROM feature_values GROUP BY position, feature))"""


def select_by_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30 features with the lowest chi-square p-values against the label."""
    ranking_df = jobs.chi_square_job(
        read_labelled_flights(spark, data_dir), scratch_path(spark, "chi_square")
    )
    return ranking_df.selectExpr("feature", "position AS feature_position")


CHI_SQUARE_SELECTION_SQL = f"""
WITH {_TESTS}
SELECT feature, CAST(position AS INTEGER) AS feature_position FROM tests ORDER BY p_value, position LIMIT 30"""


def chi_square_by_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by chi-square p-value, breaking ties at zero by strength of evidence, not column order."""
    chi_square_df = chi_square(read_labelled_flights(spark, data_dir))
    ranking_df = selection.select_chi_square(
        chi_square_df, selection.SELECTOR_SIZES["chi_square"], ties="strength"
    )
    return ranking_df.select("feature", "statistic", "dof", "feature_rank")


STRONGEST_FEATURES_SQL = f"""
WITH {_TESTS}
SELECT feature, statistic, dof, CAST(row_number() OVER (ORDER BY p_value,
    CASE WHEN p_value = 0 THEN round(statistic - dof - dof * ln(statistic / dof), 3) END DESC, feature) AS INTEGER)
    AS feature_rank
FROM tests QUALIFY feature_rank <= 30"""


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30 features with the highest absolute correlation with the label."""
    return jobs.correlation_job(
        read_labelled_flights(spark, data_dir), scratch_path(spark, "correlation")
    )


CORRELATION_SELECTION_SQL = (
    f"WITH {_CORRELATION_RANKS} SELECT * FROM ranks WHERE feature_rank <= 30"
)


def rank_by_fisher_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by Fisher score, a measure of class separation."""
    return jobs.fisher_job(
        read_labelled_flights(spark, data_dir), scratch_path(spark, "fisher")
    )


FISHER_RANKING_SQL = f"WITH {sql.FILLED} {sql.FISHER_RANKING}"


def rank_by_mean_abs_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by their mean absolute difference from the label."""
    return jobs.mad_job(
        read_labelled_flights(spark, data_dir), scratch_path(spark, "mad")
    )


LABEL_DISTANCE_RANKING_SQL = f"""
WITH {sql.FILLED}
SELECT feature, avg(abs(value - y)) AS mean_absolute_difference,
    CAST(row_number() OVER (ORDER BY avg(abs(value - y)) DESC, position) AS INTEGER) AS feature_rank
FROM number_values GROUP BY position, feature"""


def class_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by the absolute difference between their class means."""
    flights = read_labelled_flights(spark, data_dir)
    ranking_df = selection.select_largest(
        numeric_scores(flights), "mean_gap", len(flights.numbers)
    )
    return ranking_df.select(
        "feature", "mean_positive", "mean_negative", "mean_gap", "feature_rank"
    )


MEAN_GAP_RANKING_SQL = f"""
WITH {sql.FILLED},
gaps AS (
    SELECT position, feature, avg(value) FILTER (y = 1) AS mean_positive, avg(value) FILTER (y = 0) AS mean_negative,
        abs(mean_positive - mean_negative) AS mean_gap
    FROM number_values GROUP BY position, feature)
SELECT * EXCLUDE (position),
    CAST(row_number() OVER (ORDER BY mean_gap DESC NULLS LAST, position) AS INTEGER) AS feature_rank
FROM gaps"""


def drop_redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are highly correlated with a stronger predictor of the label."""
    flights = read_labelled_flights(spark, data_dir)
    return selection.flag_redundant_features(
        materialize(feature_correlations(flights)), flights.label, len(flights.features)
    )


REDUNDANT_FEATURES_SQL = f"""
WITH {_CORRELATION_RANKS}, {sql.MATRIX}
SELECT feature, feature_rank, redundant_with IS NULL AS kept, redundant_with
FROM (
    SELECT *, (
        SELECT arg_min(better.feature, better.feature_rank) FROM matrix JOIN ranks better ON better.feature = feature_b
        WHERE feature_a = own.feature AND better.feature_rank < own.feature_rank
            AND round(abs(matrix.correlation), 9) >= 0.9
    ) AS redundant_with
    FROM ranks own)"""


def selector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four selectors select each feature."""
    return selection.selector_agreement(read_labelled_flights(spark, data_dir))


SELECTOR_AGREEMENT_SQL = f"""
WITH {_TESTS}, {sql.FEATURE_SCORES}, {sql.SELECTOR_FLAGS}
SELECT * EXCLUDE (position), {sql.each("CAST(by_{0} AS INTEGER)", selection.SELECTORS, " + ")} AS votes FROM flags"""
