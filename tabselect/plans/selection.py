"""The four feature selection jobs. Each writes to a new directory, fails if it exists, and returns its ranking."""

from functools import partial

from pyspark.sql import DataFrame

from tabselect.concurrency import run_concurrently
from tabselect.operators import selection
from tabselect.operators.chi_square import chi_square
from tabselect.operators.correlation import (
    feature_correlations,
    select_label_correlations,
    pivot_correlation_matrix,
)
from tabselect.operators.moments import numeric_scores
from tabselect.operators.roles import LabelledTable
from tabselect.operators.selection import SELECTOR_SIZES
from tabselect.sources import files
from tabselect.sources.scratch import materialize, scratch_scope
from tabselect.sources.tables import write_csv, write_feature_list


def chi_square_job(
    table: LabelledTable,
    output: str,
    k: int = SELECTOR_SIZES["chi_square"],
    tie_breaker: str = "position",
) -> DataFrame:
    """Write the names of the top ``k`` features by chi-square test against the label, as text in feature order."""
    files.require_absent(table.spark, output)
    ranking_df = selection.select_chi_square(chi_square(table), k, tie_breaker)
    write_feature_list(
        table.spark, selection.selected_names(ranking_df, "position"), output
    )
    return ranking_df


@scratch_scope()
def correlation_job(
    table: LabelledTable, output: str, k: int = SELECTOR_SIZES["correlation"]
) -> DataFrame:
    """Write the Pearson matrix to ``matrix`` and the top ``k`` features by label correlation to ``top``, as CSV."""
    files.require_absent(table.spark, output)
    corr_df = materialize(feature_correlations(table))
    ranking_df = selection.select_correlation(
        select_label_correlations(corr_df, table.label), k
    ).drop("position")
    outputs = {
        "matrix": pivot_correlation_matrix(corr_df, (*table.features, table.label)),
        "top": ranking_df,
    }
    writes = [
        partial(write_csv, df, files.join(output, name)) for name, df in outputs.items()
    ]
    return run_concurrently(table.spark, writes)[-1]


def correlation_matrix_job(table: LabelledTable, output: str) -> DataFrame:
    """Write only the Pearson matrix, as wide-format CSV. Returns it in long format, with one row per pair."""
    files.require_absent(table.spark, output)
    corr_df = materialize(feature_correlations(table))
    write_csv(pivot_correlation_matrix(corr_df, (*table.features, table.label)), output)
    return corr_df


def fisher_job(table: LabelledTable, output: str, k: int | None = None) -> DataFrame:
    """Rank numeric features by descending Fisher score and write all or the top ``k`` as CSV."""
    files.require_absent(table.spark, output)
    ranking_df = selection.select_fisher(numeric_scores(table), k or len(table.numbers))
    return write_csv(
        ranking_df.select("feature", "fisher_score", "feature_rank"), output
    )


def mad_job(table: LabelledTable, output: str, k: int | None = None) -> DataFrame:
    """Write all or the top ``k`` numeric features as CSV, by descending mean absolute difference from the label."""
    files.require_absent(table.spark, output)
    ranking_df = selection.select_mad(numeric_scores(table), k or len(table.numbers))
    return write_csv(
        ranking_df.select("feature", "mean_absolute_difference", "feature_rank"), output
    )
