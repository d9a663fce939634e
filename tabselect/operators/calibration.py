"""Calibrate scores to probabilities with exact isotonic regression, globally or per ``by`` group.

Uses the pool adjacent violators algorithm (PAVA): adjacent scores whose positive rates do not increase are merged
into one step. The result is independent of merge order, so score ranges are pooled in parallel and only the few
remaining steps from each range are merged in a single task.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from tabselect.functions.columns import (
    column,
    require_columns_absent,
    unique_column_name,
)
from tabselect.operators import ordering
from tabselect.operators.evaluation import filter_scored_rows
from tabselect.operators.joins import lookup_join
from tabselect.sources.scratch import materialize
from tabselect.sources.shipping import ship_library

_STEP_COLUMNS = ("lowest_score", "highest_score", "n_rows", "positives")


def fit_isotonic_steps(
    df: DataFrame, label: str, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Fit the non-decreasing step function of the score that minimizes squared error against the label.

    Returns one row per step: ``step_no`` (1-based), ``lowest_score``, ``highest_score``, ``n_rows``, ``positives``
    and ``probability``.
    """
    ship_library(df.sparkSession)
    score_value = column(score).cast("double")
    counts = filter_scored_rows(df, label, score).groupBy(
        _group_key(by).alias("group"), score_value.alias("lowest_score")
    )
    counts = counts.agg(
        count("*").alias("n_rows"), count_if(column(label) == 1).alias("positives")
    )
    steps = materialize(counts.withColumn("highest_score", col("lowest_score")))

    num_steps = steps.count()
    prev_num_steps = math.inf
    while ordering.ROWS_PER_TASK < num_steps < prev_num_steps / 2:
        partitioned_df = steps.repartitionByRange(
            math.ceil(num_steps / ordering.ROWS_PER_TASK), "group", "lowest_score"
        )
        steps = materialize(_pool_partitions(partitioned_df))
        num_steps, prev_num_steps = steps.count(), num_steps

    step_no = (
        row_number()
        .over(Window.partitionBy("group").orderBy("lowest_score"))
        .alias("step_no")
    )
    keys = (col("group")[name].alias(name) for name in by)
    probability = (col("positives") / col("n_rows")).alias("probability")
    return _pool_partitions(steps.repartition("group")).select(
        *keys, step_no, *_STEP_COLUMNS, probability
    )


def with_probability(
    df: DataFrame, steps: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Add a calibrated ``probability`` column by binary search over the fitted steps of each row's group.

    Uses the last step starting at or below the score, falling back to the first step. The probability is null if the
    score is missing or the group has no steps.
    """
    require_columns_absent(df, ["probability"])
    group_col, steps_col, index_col = (
        unique_column_name(stem, df) for stem in ("group", "steps", "place")
    )
    sorted_steps = sort_array(collect_list(struct("lowest_score", "probability")))
    steps_by_group = steps.groupBy(_group_key(by).alias(group_col)).agg(
        sorted_steps.alias(steps_col)
    )
    joined_df = lookup_join(
        df.withColumn(group_col, _group_key(by)), steps_by_group, group_col
    )

    joined_df = joined_df.withColumn(
        index_col, when(~isnan(column(score)) & column(score).isNotNull(), 0)
    )
    for bit in reversed(
        range((steps.agg(F.max("step_no")).first()[0] or 0).bit_length())
    ):
        next_index = col(index_col) + 2**bit
        should_advance = get(steps_col, next_index)["lowest_score"] <= column(score)
        joined_df = joined_df.withColumn(
            index_col, when(should_advance, next_index).otherwise(col(index_col))
        )
    return joined_df.withColumn(
        "probability", get(steps_col, col(index_col))["probability"]
    ).drop(group_col, steps_col, index_col)


def _group_key(by: Sequence[str]) -> Column:
    """Build a struct key so that equality is null-safe and also works when ``by`` is empty."""
    return struct(lit(0).alias("_any"), *map(column, by))


def _pool_partitions(steps: DataFrame) -> DataFrame:
    sorted_df = steps.sortWithinPartitions("group", "lowest_score").select(
        "*", to_json("group").alias("name")
    )
    return sorted_df.mapInArrow(
        _pool_adjacent_violators, steps.select("group", *_STEP_COLUMNS).schema
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run PAVA on each group, keeping only the current group's steps in memory."""
    for _, chunks in groupby(
        _split_batches_by_group(batches), lambda chunk: chunk["name"][0]
    ):
        stack = []
        for chunk in chunks:
            for min_score, max_score, num_rows, positives in _pool_vectorized(
                *(chunk[name].to_numpy() for name in _STEP_COLUMNS)
            ):
                while stack and stack[-1][3] * num_rows >= positives * stack[-1][2]:
                    min_score, _, prev_num_rows, prev_positives = stack.pop()
                    num_rows = num_rows + prev_num_rows
                    positives = positives + prev_positives
                stack.append((min_score, max_score, num_rows, positives))
        columns = [
            pa.repeat(chunk["group"][0], len(stack)),
            *map(pa.array, zip(*stack)),
        ]
        yield pa.record_batch(columns, ["group", *_STEP_COLUMNS])


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["name"]).run_ends.to_pylist()
        yield from (batch[start:stop] for start, stop in pairwise([0, *run_ends]))


def _pool_vectorized(
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    row_counts: np.ndarray,
    positives: np.ndarray,
) -> Iterator[tuple]:
    """Pool adjacent violators in vectorized passes while each pass removes more than 10% of the steps.

    Only merges pairs whose comparison cannot be affected by floating-point rounding.
    """
    while True:
        positive_rates = positives / row_counts
        violations = (
            (positive_rates[1:] < positive_rates[:-1])
            | (positives[1:] == 0)
            | (positives[:-1] == row_counts[:-1])
        )
        if np.count_nonzero(violations) <= len(row_counts) // 10:
            return zip(
                min_scores.tolist(),
                max_scores.tolist(),
                row_counts.tolist(),
                positives.tolist(),
            )
        starts = np.flatnonzero(np.append(True, ~violations))
        min_scores = min_scores[starts]
        max_scores = np.maximum.reduceat(max_scores, starts)
        row_counts = np.add.reduceat(row_counts, starts)
        positives = np.add.reduceat(positives, starts)
