"""Ranks and running totals with bounded rows per task, unlike a window, which sends each group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tabselect.functions.columns import column
from tabselect.sources.scratch import materialize

ROWS_PER_TASK = 500_000
_MAX_RANGE_PARTITIONS = 50_000


def top(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str = "feature_rank"
) -> DataFrame:
    """Return the top ``n`` rows in the given order, with a 1-based rank in ``rank_col``."""
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(rank_col, (monotonically_increasing_id() + 1).cast("int"))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    amounts: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<amount>`` and a group total ``total_<amount>`` for each amount.

    ``order`` must have no ties within a group. ``largest_group`` is an upper bound on the rows per group;
    if omitted, the input is materialized and the group sizes are counted. Groups too large for a single task
    are range-partitioned.
    """
    row_count = None
    if largest_group is None:
        df = materialize(df)
        group_sizes_df = df.groupBy(*map(column, by)).agg(count("*").alias("_rows"))
        row_count, largest_group = group_sizes_df.agg(
            F.sum("_rows"), F.max("_rows")
        ).first()
    if (largest_group or 0) > ROWS_PER_TASK:
        return range_partitioned_totals(df, by, order, amounts, row_count or df.count())
    return _window_totals(df, by, order, amounts)


def _cumulative_window(by: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    window = Window.partitionBy(*map(column, by))
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _window_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], amounts: Sequence[str]
) -> DataFrame:
    return df.select(
        "*",
        *(
            F.sum(amount).over(_cumulative_window(by, order)).alias(f"running_{amount}")
            for amount in amounts
        ),
        *(
            F.sum(amount)
            .over(Window.partitionBy(*map(column, by)))
            .alias(f"total_{amount}")
            for amount in amounts
        ),
    )


def range_partitioned_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    amounts: Sequence[str],
    rows: int,
) -> DataFrame:
    """Compute ``running_totals`` for groups of any size. ``rows`` is the approximate row count of ``df``.

    Computes cumulative sums within evenly sized range partitions, then offsets each by the preceding totals.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(rows / ROWS_PER_TASK), parallelism), _MAX_RANGE_PARTITIONS
    )
    range_df = df.repartitionByRange(num_partitions, *map(column, by), *order)
    # Range boundaries are sampled, so materialize the partition IDs to keep them consistent for both uses below.
    partitioned_df = materialize(range_df.withColumn("_slice", spark_partition_id()))
    # Wrap the group keys in a struct to make the join null-safe.
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(lit(0), *map(column, by))
    )
    keys = ["_group", "_slice"]

    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    offsets_df = _window_totals(subtotals_df, ["_group"], [asc("_slice")], amounts)
    offsets_df = offsets_df.withColumns(
        {f"running_{name}": col(f"running_{name}") - col(name) for name in amounts}
    )
    joined_df = partitioned_df.repartition(2 * num_partitions, *keys).join(
        offsets_df.drop(*amounts), keys
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}")
        + F.sum(name).over(_cumulative_window(keys, order))
        for name in amounts
    }
    return joined_df.withColumns(running_cols).drop(*keys)
