"""Pairwise Pearson correlations between columns, and per-group correlations between features and the label."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide

from tabselect.functions.columns import array_of, column, name_at, quoted
from tabselect.functions.execution import coalesce_for_summaries
from tabselect.operators.encoding import Encoder
from tabselect.operators.moments import class_moments, merge_moments, moment_scores
from tabselect.operators.roles import LabelledTable
from tabselect.sources.scratch import materialize

_PRODUCTS_SCHEMA = "position_a int, position_b int, n bigint, mean_a double, mean_b double, products double"


def _centred_products(vectors: DataFrame, num_columns: int) -> DataFrame:
    """Reduce each partition to its row count, means and centred sum of products for every column pair."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        origin = None
        means = np.zeros(num_columns)
        products = np.zeros((num_columns, num_columns))
        for batch in filter(len, batches):
            values = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_columns)
            )
            # Subtract the first row so constant columns are exactly 0 and large ids do not lose precision.
            origin = values[0].copy() if origin is None else origin
            values = values - origin
            batch_means = values.mean(axis=0)
            values -= batch_means
            delta = batch_means - means
            batch_weight = len(values) / (n + len(values))
            products += values.T @ values + np.outer(delta, delta) * n * batch_weight
            means += delta * batch_weight
            n += len(values)
        if n:
            a, b = (index.astype(np.int32) for index in np.triu_indices(num_columns))
            means += origin
            arrays = [a, b, np.full(len(a), n), means[a], means[b], products[a, b]]
            yield pa.record_batch(
                arrays,
                ["position_a", "position_b", "n", "mean_a", "mean_b", "products"],
            )

    return coalesce_for_summaries(vectors).mapInArrow(
        reduce_partition, _PRODUCTS_SCHEMA
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of ``columns`` in one scan. Values must be numeric and finite.

    Returns ``position_a``, ``position_b``, ``feature_a``, ``feature_b`` and ``correlation``, which is null
    if either column is constant. Products are aggregated per partition, so only partial sums are shuffled.
    """
    partition_stats = _centred_products(
        df.select(array_of(columns).alias("vector")), len(columns)
    )
    pair_window = Window.partitionBy("position_a", "position_b")

    def deviation(mean_col: str) -> Column:
        offset = col(mean_col) - F.min(mean_col).over(pair_window)
        return offset - F.sum(offset * col("n")).over(pair_window) / F.sum("n").over(
            pair_window
        )

    upper_triangle = (
        partition_stats.withColumn(
            "between", col("n") * deviation("mean_a") * deviation("mean_b")
        )
        .groupBy("position_a", "position_b")
        .agg(F.sum(col("products") + col("between")).alias("products"))
    )
    symmetric_pairs = "array(struct(position_a AS a, position_b AS b), struct(position_b AS a, position_a AS b))"
    cells = upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs})) AS (position_a, position_b)",
        "products",
    )
    norm = F.max(
        expr("if(position_a = position_b AND products > 0, sqrt(products), NULL)")
    )
    norm_product = norm.over(Window.partitionBy("position_a")) * norm.over(
        Window.partitionBy("position_b")
    )
    clamped_r = "if(position_a = position_b OR abs(r) > 1, sign(r), r)"
    return cells.withColumn("r", try_divide("products", norm_product)).select(
        "position_a",
        "position_b",
        name_at(columns, "position_a").alias("feature_a"),
        name_at(columns, "position_b").alias("feature_b"),
        expr(clamped_r).alias("correlation"),
    )


def feature_correlations(table: LabelledTable) -> DataFrame:
    """Compute the ``correlation_matrix`` of the features followed by the label, treating category codes as numeric."""
    encoded_df = Encoder.fit(table).columns(table.rows, keep=[table.label])
    return correlation_matrix(encoded_df, (*table.features, table.label))


def pivot_correlation_matrix(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot to wide format: a ``feature`` column, then one column per variable, with rows in the same order."""
    rows = matrix.groupBy("position_a", "feature_a").agg(
        expr("map_from_entries(collect_list(struct(position_b, correlation))) AS cells")
    )
    cell_exprs = (
        f"cells[{position}] AS {quoted(name)}" for position, name in enumerate(columns)
    )
    return (
        rows.orderBy("position_a")
        .limit(len(columns))
        .selectExpr("feature_a AS feature", *cell_exprs)
    )


def select_label_correlations(matrix: DataFrame, label: str) -> DataFrame:
    """Select each feature's correlation with the label as ``position``, ``feature`` and ``correlation``."""
    label_pairs = matrix.where(
        (col("feature_b") == label) & (col("feature_a") != label)
    )
    return label_pairs.selectExpr(
        "position_a AS position", "feature_a AS feature", "correlation"
    )


def label_correlations_by(table: LabelledTable, by: Sequence[str]) -> DataFrame:
    """Compute each numeric feature's per-group ``correlation`` and ``overall_correlation`` with the label."""
    moments = materialize(class_moments(table, by))
    overall = moment_scores(merge_moments(moments)).selectExpr(
        "position", "correlation AS overall_correlation"
    )
    # Safe to broadcast: there is only one row per feature.
    return (
        moment_scores(moments, by)
        .join(broadcast(overall), "position")
        .withColumn("n_rows", col("positives") + col("negatives"))
        .select(
            *map(column, by), "feature", "n_rows", "correlation", "overall_correlation"
        )
    )
