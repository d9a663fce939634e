"""Numeric feature scores derived from per-class summary statistics.

``class_moments`` scans the data once for all features and aggregates before the shuffle. The scores are
computed from its small result, so several of them can share a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, var_samp

from tabselect.functions.columns import column, posexplode_columns, name_at, quoted
from tabselect.operators.cleaning import is_finite
from tabselect.operators.roles import LabelledTable


def class_moments(table: LabelledTable, by: Sequence[str] = ()) -> DataFrame:
    """Compute moments per group, numeric feature and observed class, ignoring null and non-finite values.

    Columns: ``by``, ``position``, ``feature``, ``class``, ``n_values``, ``mean_value``, ``sample_variance``,
    ``lowest``, ``highest`` and ``label_distance``, the sum of absolute differences between value and 0/1 label.
    """
    values_df = table.rows.select(
        *map(column, by),
        column(table.label).alias("class"),
        posexplode_columns(table.numbers),
    )
    values_df = values_df.withColumn(
        "value", expr(f"if({is_finite('value')}, value, NULL)")
    )
    moments_df = values_df.groupBy(*map(column, by), "position", "class").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        var_samp("value").alias("sample_variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        expr("sum(abs(value - class)) AS label_distance"),
    )
    return _zero_constant_variance(
        moments_df.withColumn("feature", name_at(table.numbers))
    )


def merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial class moments into moments for the whole table. ``partials_df`` is read twice."""
    keys = ["position", "feature", "class"]
    means_df = partials_df.groupBy(*keys).agg(
        expr("try_divide(sum(mean_value * n_values), sum(n_values)) AS overall_mean")
    )
    sum_of_squares = "coalesce(sample_variance, 0) * (n_values - 1) + n_values * pow(mean_value - overall_mean, 2)"
    # The means are safe to broadcast: there are at most two rows per feature.
    merged_df = (
        partials_df.join(broadcast(means_df), keys)
        .groupBy(*keys, col("overall_mean").alias("mean_value"))
        .agg(
            F.sum("n_values").alias("n_values"),
            expr(
                f"try_divide(sum({sum_of_squares}), sum(n_values) - 1) AS sample_variance"
            ),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("label_distance").alias("label_distance"),
        )
    )
    return _zero_constant_variance(merged_df)


def moments_of_counts(counts_df: DataFrame) -> DataFrame:
    """Compute class moments from per-value class counts.

    ``counts_df`` must have the columns ``position``, ``feature``, ``value``, ``positives`` and ``negatives``.
    """
    partials_df = counts_df.selectExpr(
        "position",
        "feature",
        "value",
        "stack(2, 1, positives, 0, negatives) AS (class, n_values)",
    ).where("n_values > 0")
    value = col("value")
    return merge_moments(
        partials_df.withColumns(
            {
                "mean_value": value,
                "sample_variance": lit(0.0),
                "lowest": value,
                "highest": value,
                "label_distance": expr("n_values * abs(value - class)"),
            }
        )
    )


def _zero_constant_variance(moments_df: DataFrame) -> DataFrame:
    """Set the exact mean and zero variance where all values are equal.

    Merging partial sums can leave floating-point noise, such as a variance of 1e-26, which inflates ratios.
    """
    return moments_df.withColumns(
        {
            "mean_value": expr("if(lowest = highest, lowest, mean_value)"),
            "sample_variance": expr(
                "if(lowest = highest AND n_values > 1, 0D, sample_variance)"
            ),
        }
    )


def moment_scores(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute scores per group and feature from class moments.

    Returns ``positives``, ``negatives``, ``mean_positive``, ``mean_negative`` and these scores:

    - ``mean_gap``: the absolute difference between the class means;
    - ``fisher_score``: the squared mean gap divided by the sum of the class variances;
    - ``mean_absolute_difference``: the mean absolute difference between a value and its 0/1 label;
    - ``correlation``: Pearson's r with the label.

    A score is null when it is undefined because a class is too small or the variance is zero.
    """
    keys = [*map(quoted, by), "position", "feature"]
    class_aggs = []
    for class_name, label_value in (("positive", 1), ("negative", 0)):
        class_aggs += [
            expr(f"sum(if(class = {label_value}, n_values, 0)) AS {class_name}s"),
            expr(
                f"max(if(class = {label_value}, mean_value, NULL)) AS mean_{class_name}"
            ),
            expr(
                f"max(if(class = {label_value}, sample_variance, NULL)) AS variance_{class_name}"
            ),
        ]
    pivoted_df = moments_df.groupBy(*keys).agg(
        *class_aggs,
        F.sum("label_distance").alias("label_distance"),
        expr("sum(coalesce(sample_variance, 0) * (n_values - 1)) AS squares_within"),
    )
    mean_diff = "(mean_positive - mean_negative)"
    # For a 0/1 label, r squared is the between-class sum of squares divided by the total sum of squares.
    squares_between = f"pow({mean_diff}, 2) * positives * try_divide(negatives, positives + negatives)"
    return pivoted_df.selectExpr(
        *keys,
        "positives",
        "negatives",
        "mean_positive",
        "mean_negative",
        f"abs({mean_diff}) AS mean_gap",
        f"try_divide(pow({mean_diff}, 2), variance_positive + variance_negative) AS fisher_score",
        "try_divide(label_distance, positives + negatives) AS mean_absolute_difference",
        f"sign({mean_diff}) * sqrt(try_divide({squares_between}, {squares_between} + squares_within)) AS correlation",
    )


def numeric_scores(table: LabelledTable, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``moment_scores`` for a table's numeric features in a single scan."""
    return moment_scores(class_moments(table, by), by)


def fisher_scores(table: LabelledTable, by: Sequence[str] = ()) -> DataFrame:
    """Return the Fisher score and class counts per group and numeric feature, omitting undefined scores."""
    scores_df = numeric_scores(table, by).where("fisher_score IS NOT NULL")
    return scores_df.select(
        *map(column, by), "feature", "positives", "negatives", "fisher_score"
    )
