"""Rank features by score and select the top k.

A score table has one row per feature, with its ``position`` and ``feature`` name. Rankings add a 1-based
``feature_rank``. Undefined scores rank last, and ties are broken by lowest position unless stated otherwise.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from tabselect.concurrency import run_concurrently
from tabselect.functions.columns import name_at, round_significant
from tabselect.operators.chi_square import (
    chi_square,
    chi_square_of_counts,
    value_counts,
)
from tabselect.operators.correlation import select_label_correlations
from tabselect.operators.encoding import Codebook
from tabselect.operators.moments import moment_scores, moments_of_counts, numeric_scores
from tabselect.operators.ordering import top
from tabselect.operators.roles import LabelledTable
from tabselect.sources.scratch import materialize, scratch_scope
from tabselect.sources.tables import settled, create_small_table

# Default number of features to select, per selector.
SELECTOR_SIZES = {"chi_square": 30, "correlation": 30, "fisher": 22, "mad": 30}

CORRELATION_DECIMALS = 9


def select_chi_square(
    scores: DataFrame, k: int, ties: Literal["position", "strength"] = "position"
) -> DataFrame:
    """Select the ``k`` features with the smallest p-values.

    On large tables most p-values underflow to 0, so ``ties="position"`` just picks the first columns.
    ``ties="strength"`` ranks them by the exponent of the Chernoff bound on p, which does not underflow, then by name.
    """
    strength = expr(
        "if(p_value = 0, round(statistic - dof - dof * ln(try_divide(statistic, dof)), 3), NULL)"
    )
    tie_breakers = {"position": ["position"], "strength": [strength.desc(), "feature"]}
    return top(scores, ["p_value", *tie_breakers[ties]], k)


def select_correlation(scores: DataFrame, k: int) -> DataFrame:
    """Select the ``k`` features with the highest ``abs_correlation`` with the label."""
    abs_scores = scores.withColumn("abs_correlation", F.abs("correlation"))
    return top(
        abs_scores,
        [F.round("abs_correlation", CORRELATION_DECIMALS).desc(), "position"],
        k,
    )


def select_largest(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    """Select the ``k`` features with the highest values in ``score_col``."""
    return top(scores, [round_significant(col(score_col)).desc(), "position"], k)


def select_fisher(scores: DataFrame, k: int) -> DataFrame:
    """Select the ``k`` features with the highest non-null Fisher scores."""
    return select_largest(scores.where("fisher_score IS NOT NULL"), "fisher_score", k)


def select_mad(scores: DataFrame, k: int) -> DataFrame:
    """Select the ``k`` features with the highest mean absolute difference from the label.

    Features are not scaled, so those with large magnitudes dominate.
    """
    return select_largest(
        scores.where("mean_absolute_difference IS NOT NULL"),
        "mean_absolute_difference",
        k,
    )


SELECTORS = {
    "chi_square": select_chi_square,
    "correlation": select_correlation,
    "fisher": select_fisher,
    "mad": select_mad,
}


@scratch_scope()
def feature_scores(
    table: LabelledTable, precomputed_counts: DataFrame | None = None
) -> DataFrame:
    """Compute all four selectors' scores for every feature, reading each column once.

    All scores are derived from per-class value counts, so the rows need no encoding. Pass the table's
    ``value_counts`` as ``precomputed_counts`` to skip the scan as well.
    ``fisher_score`` and ``mean_absolute_difference`` are null for categorical features.
    """
    counts = materialize(
        value_counts(table) if precomputed_counts is None else precomputed_counts
    )
    is_numeric = f"position >= {len(table.categories)}"

    def score_moments() -> DataFrame:
        values = counts.where(is_numeric).withColumn(
            "value", col("category").try_cast("double")
        )
        if table.categories:
            category_counts = counts.where(f"NOT {is_numeric}").withColumn(
                "column_name", name_at(table.sources)
            )
            frequencies = category_counts.selectExpr(
                "column_name", "category", "positives + negatives AS frequency"
            )
            codes = Codebook.from_frequencies(
                frequencies, table.categories
            ).table.withColumnRenamed("code", "value")
            values = values.union(
                category_counts.join(codes, ["column_name", "category"]).select(
                    *values.columns
                )
            )
        scores = moment_scores(
            moments_of_counts(values.withColumn("feature", name_at(table.features)))
        )
        return settled(
            scores.selectExpr(
                "position",
                "correlation",
                f"if({is_numeric}, fisher_score, NULL) AS fisher_score",
                f"if({is_numeric}, mean_absolute_difference, NULL) AS mean_absolute_difference",
            )
        )

    chi2, scores = run_concurrently(
        table.spark,
        [lambda: chi_square_of_counts(counts, table.features), score_moments],
    )
    return settled(chi2.join(scores, "position", "left"))


def selected_names(ranking: DataFrame, order_by: str = "feature_rank") -> list[str]:
    """Return the feature names in rank order, or in feature vector order with ``order_by="position"``."""
    return [name for _, name in sorted(ranking.select(order_by, "feature").collect())]


def choose_features(
    table: LabelledTable,
    sizes: Mapping[str, int] = SELECTOR_SIZES,
    precomputed_counts: DataFrame | None = None,
) -> dict[str, list[str]]:
    """Return the selected feature names for each selector in ``sizes``, using a single shared scan.

    Names are in rank order, except for chi-square, which uses feature order because its p-values are mostly tied.
    Pass the table's ``value_counts`` as ``precomputed_counts`` to skip the scan.
    """
    unknown_selectors = set(sizes) - set(SELECTORS)
    if unknown_selectors:
        raise ValueError(f"no such selectors: {', '.join(sorted(unknown_selectors))}")
    if precomputed_counts is not None:
        scores = feature_scores(table, precomputed_counts)
    elif set(sizes) <= {"fisher", "mad"}:
        scores = settled(numeric_scores(table))
    else:
        scores = (
            chi_square(table) if set(sizes) == {"chi_square"} else feature_scores(table)
        )
    return {
        name: selected_names(
            SELECTORS[name](scores, k),
            "position" if name == "chi_square" else "feature_rank",
        )
        for name, k in sizes.items()
    }


def selector_agreement(
    table: LabelledTable, sizes: Mapping[str, int] = SELECTOR_SIZES
) -> DataFrame:
    """Return one row per feature with a ``by_<selector>`` flag for each selector and the total ``votes``."""
    selections = choose_features(table, sizes)
    flags = {
        feature: [feature in names for names in selections.values()]
        for feature in table.features
    }
    schema = ", ".join(
        ["feature string", *(f"by_{name} boolean" for name in selections), "votes int"]
    )
    return create_small_table(
        table.spark,
        [(feature, *votes, sum(votes)) for feature, votes in flags.items()],
        schema,
    )


def flag_redundant_features(
    matrix: DataFrame, label: str, num_features: int, threshold: float = 0.9
) -> DataFrame:
    """Flag features whose absolute correlation with a higher-ranked feature is at least ``threshold``.

    ``matrix`` is the correlation matrix of ``num_features`` features and the label. Features are ranked by absolute
    correlation with the label. Returns ``feature``, ``feature_rank``, ``kept`` and ``redundant_with``, which names
    the highest-ranked correlated feature, even if that feature is itself redundant.
    """
    ranks = settled(
        select_correlation(
            select_label_correlations(matrix, label), num_features
        ).select("feature", "feature_rank")
    )
    correlated_pairs = matrix.where(
        F.round(F.abs("correlation"), CORRELATION_DECIMALS) >= threshold
    )
    best_matches = (
        correlated_pairs.join(ranks.toDF("feature_b", "rank_b"), "feature_b")
        .groupBy(col("feature_a").alias("feature"))
        .agg(
            min_by("feature_b", "rank_b").alias("partner"),
            F.min("rank_b").alias("partner_rank"),
        )
    )
    redundant_with = when(col("partner_rank") < col("feature_rank"), col("partner"))
    return ranks.join(best_matches, "feature", "left").select(
        "feature",
        "feature_rank",
        redundant_with.isNull().alias("kept"),
        redundant_with.alias("redundant_with"),
    )
