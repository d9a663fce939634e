"""Measure feature drift between a model's training data (the baseline) and current data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, expr, lit

from tabselect.functions.columns import posexplode_columns
from tabselect.operators.ordering import running_totals
from tabselect.operators.roles import LabelledTable
from tabselect.sources.scratch import scratch_scope
from tabselect.sources.tables import create_small_table


@scratch_scope()
def population_stability(
    baseline: LabelledTable, current: LabelledTable, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature present in both tables.

    Returns ``feature``, ``buckets`` (the number of non-empty buckets) and ``stability_index``, which is null if
    either table is empty. A PSI above 0.25 is commonly taken as a signal to retrain.

    Each baseline category gets its own bucket, and unseen categories share one. Numeric features are split into
    ``bins`` buckets at the exact baseline quantiles. Bucket counts are smoothed by adding 0.5 to avoid log(0).
    """
    categorical_cols = [
        name for name in baseline.categories if name in current.categories
    ]
    numeric_cols = [name for name in baseline.numbers if name in current.numbers]

    categorical_counts = _value_counts(baseline, current, categorical_cols, "string")
    categorical_counts = categorical_counts.selectExpr(
        "position", "if(earlier > 0, value, NULL) AS bucket", "earlier", "later"
    )
    numeric_counts = _value_counts(baseline, current, numeric_cols, "double")
    cumulative_counts = running_totals(
        numeric_counts, ["position"], [asc("value")], ["earlier"]
    )
    # A bin boundary is below a value if and only if the baseline rows below that value reach the boundary's quantile.
    bin_index = f"least({bins} * (running_earlier - earlier) div greatest(total_earlier, 1), {bins - 1})"
    binned_counts = cumulative_counts.selectExpr(
        f"position + {len(categorical_cols)}",
        f"string({bin_index})",
        "earlier",
        "later",
    )

    buckets = categorical_counts.union(binned_counts).groupBy("position", "bucket")
    buckets = buckets.agg(
        (F.sum("earlier") + 0.5).alias("p"), (F.sum("later") + 0.5).alias("q")
    )
    # Each table's proportions sum to 1, so the logarithms of the two totals cancel out.
    psi_expr = "sum(q * ln(q / p)) / sum(q) - sum(p * ln(q / p)) / sum(p)"
    psi_df = buckets.groupBy("position").agg(
        count("*"), expr(f"if(least(max(p), max(q)) > 1, {psi_expr}, NULL)")
    )
    metrics_by_position = {position: metrics for position, *metrics in psi_df.collect()}
    rows = [
        (name, *metrics_by_position.get(position, (0, None)))
        for position, name in enumerate([*categorical_cols, *numeric_cols])
    ]
    return create_small_table(
        baseline.spark, rows, "feature string, buckets bigint, stability_index double"
    )


def _value_counts(
    baseline: LabelledTable,
    current: LabelledTable,
    columns: Sequence[str],
    data_type: str,
) -> DataFrame:
    values = baseline.rows.select(
        lit(False).alias("is_later"), posexplode_columns(columns, data_type)
    )
    values = values.union(
        current.rows.select(lit(True), posexplode_columns(columns, data_type))
    )
    counts = count_if(~col("is_later")).alias("earlier"), count_if("is_later").alias(
        "later"
    )
    return values.groupBy("position", "value").agg(*counts)
