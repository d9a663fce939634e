"""Deterministic train/test splitting, resampling and class weighting.

Random values are derived from a hash of the seed and the row's key, or of all columns if no key is given.
Results are therefore independent of row order, partitioning and task retries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    when,
    xxhash64,
)

from tabselect.functions import draws
from tabselect.functions.columns import (
    column,
    quoted,
    require_columns_absent,
    unique_column_name,
)
from tabselect.functions.draws import DEFAULT_SEED
from tabselect.functions.execution import with_pushdown_barrier
from tabselect.operators.cleaning import encode_label
from tabselect.operators.joins import fits_broadcast
from tabselect.operators.roles import filter_by_class
from tabselect.sources.scratch import materialize

log = logging.getLogger(__name__)

SIDES = ("train", "test")
TRAIN_SHARE = 0.7
FOLDS = 5

# A row's copy count is the sum of one or more trials, each a Poisson draw with at most this mean.
_MAX_MEAN = 64.0
_TRIALS_PER_CHUNK = 64
_SHARDS_PER_GROUP = 16_384
_COPIES_PER_TASK = 2_000_000


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_rows``, ``positives``, ``negatives``, ``null_labels`` and balance ratios, optionally by group."""
    encoded_df = encode_label(
        df.withColumn("_null_label", column(label).isNull()), label
    )
    counts = encoded_df.groupBy(*map(column, by)).agg(
        count("*").alias("total_rows"),
        count_if(column(label) == 1).alias("positives"),
        count_if(column(label) == 0).alias("negatives"),
        count_if("_null_label").alias("null_labels"),
    )
    return balance_ratios(counts)


def balance_ratios(counts: DataFrame) -> DataFrame:
    """Add ``imbalance_ratio`` (negatives per positive) and ``positive_share``. Each is null if undefined."""
    return counts.selectExpr(
        "*",
        "try_divide(negatives, positives) AS imbalance_ratio",
        "try_divide(positives, positives + negatives) AS positive_share",
    )


def class_weights(df: DataFrame, label: str, output: str = "class_weight") -> DataFrame:
    """Add balanced class weights for a 0/1 label, weighting each class by the other class's share of rows."""
    positive_share = class_balance(df, label).first().positive_share or 0.0
    return df.withColumn(
        output, when(column(label) == 1, 1.0 - positive_share).otherwise(positive_share)
    )


def _identity(df: DataFrame, key: str | None) -> Column:
    return (
        column(key) if key else expr(f"xxhash64({', '.join(map(quoted, df.columns))})")
    )


def _with_stable_column(
    df: DataFrame, key: str | None, output: str, value: Column
) -> DataFrame:
    require_columns_absent(df, [output])
    # Pushing a filter down through the full-row hash would take optimiser time exponential in the column count.
    return df.withColumn(output, value if key else with_pushdown_barrier(value))


def with_side(
    df: DataFrame,
    key: str | None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``side`` column set to ``train`` or ``test``. Duplicate records are assigned to the same split."""
    uniform = draws.portable_uniform(_identity(df, key), "split", seed)
    return _with_stable_column(
        df, key, "side", when(uniform < train_share, "train").otherwise("test")
    )


def with_fold(
    df: DataFrame,
    key: str | None,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
    output: str = "fold",
) -> DataFrame:
    """Add a zero-based cross-validation fold index. Duplicate records are assigned to the same fold."""
    uniform = draws.portable_uniform(_identity(df, key), "fold", seed)
    return _with_stable_column(df, key, output, floor(uniform * folds).cast("int"))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets by its ``side`` column, dropping that column."""
    train_df, test_df = (df.where(col("side") == side).drop("side") for side in SIDES)
    return train_df, test_df


def split(
    df: DataFrame,
    key: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets using two filters. The split is not stratified and proportions are approximate."""
    return split_train_test(with_side(df, key, train_share, seed))


def assign_sides(
    df: DataFrame,
    key: str | None,
    train_share: float = TRAIN_SHARE,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the ``side`` and ``fold`` columns. ``fold`` is null for test rows."""
    assigned_df = with_fold(with_side(df, key, train_share, seed), key, folds, seed)
    return assigned_df.withColumn("fold", when(col("side") == "train", col("fold")))


@dataclass(frozen=True)
class Sample:
    """A sample with replacement, stored as a copy count per distinct row.

    ``portions`` holds the data columns listed in ``columns`` and the count columns listed in ``counts``.
    If ``divided`` is true, rows with high copy counts are split into chunks to avoid write skew.
    """

    portions: DataFrame
    columns: tuple[str, ...]
    divided: bool
    counts: tuple[str, ...] = ("input_rows", "copies")

    def split(self, train_share: float = TRAIN_SHARE) -> Sample:
        """Assign each copy to a split independently, adding the ``train_copies`` and ``test_copies`` counts."""
        chunk_id = xxhash64("_identity", "_first_trial", lit("side"))
        df = self.portions.withColumn(
            "train_copies", draws.sample_binomial(chunk_id, col("copies"), train_share)
        )
        df = df.withColumn("test_copies", col("copies") - col("train_copies"))
        return replace(
            self, portions=df, counts=(*self.counts, "train_copies", "test_copies")
        )

    def rows(self, count_col: str = "copies") -> DataFrame:
        """Explode the sample, or the split selected by ``count_col``, into one row per copy."""
        return _replicate_rows(self.portions, col(count_col)).selectExpr(
            *map(quoted, self.columns)
        )

    def summary(self) -> DataFrame:
        """Return each distinct input row with its counts. Rows that were not sampled have 0 copies."""
        quoted_cols = list(map(quoted, self.columns))
        if self.divided:
            return self.portions.groupBy(*quoted_cols).agg(
                *(F.sum(name).alias(name) for name in self.counts)
            )
        return self.portions.selectExpr(
            *quoted_cols, *(f"bigint({name}) AS {name}" for name in self.counts)
        )


class DistinctRowCounts:
    """The distinct rows of a DataFrame and their ``input_rows`` counts, used for sampling with replacement.

    Duplicate rows have the same hash but must be sampled independently. Counting them solves this in one shuffle,
    and map-side aggregation reduces even a heavily skewed record to a few shuffled rows.

    Rows matching ``in_place`` skip that shuffle if their record is unique, which is checked by counting only the keys.
    If there are too many duplicate keys to broadcast, all rows are shuffled. The sample is the same either way.
    """

    def __init__(
        self, df: DataFrame, key: str | None = None, in_place: Column | None = None
    ):
        require_columns_absent(
            df, ["input_rows", "copies", "train_copies", "test_copies"]
        )
        self._columns = tuple(df.columns)
        self._identity = _identity(df, key)
        to_count, unique_df = (
            (df, None)
            if in_place is None
            else _split_unique_rows(df, self._identity, in_place)
        )
        self._groups = materialize(
            to_count.groupBy(*map(quoted, df.columns)).agg(
                count("*").alias("input_rows")
            )
        )
        if unique_df is not None:
            self._groups = self._groups.unionByName(
                unique_df.withColumn("input_rows", lit(1).cast("bigint"))
            )

    def resample(self, fraction: float, seed: int = DEFAULT_SEED) -> Sample:
        """Sample each row a Poisson-distributed number of times with mean ``fraction``, which may exceed 1."""
        num_rows, max_count = self._measure()
        return self._draw(
            lit(True), fraction, seed, max_count, num_rows * max(fraction, 1)
        )

    def oversample(self, label: str, seed: int = DEFAULT_SEED) -> Sample:
        """Resample class 1 with replacement to about the size of class 0, keeping every other row once."""
        is_positive = column(label) == 1
        num_rows, max_count, num_pos, num_neg = self._measure(
            is_positive, column(label) == 0
        )
        if not num_pos:
            _warn_no_positives(label)
        return self._draw(
            is_positive,
            num_neg / num_pos if num_pos else 1.0,
            seed,
            max_count,
            num_rows + num_neg,
        )

    def _measure(self, *conditions: Column) -> list[int]:
        """Return the total row count, the maximum ``input_rows``, and the number of rows matching each condition."""
        match_counts = (
            F.sum(when(condition, col("input_rows"))) for condition in conditions
        )
        return [
            n or 0
            for n in self._groups.agg(
                F.sum("input_rows"), F.max("input_rows"), *match_counts
            ).first()
        ]

    def _draw(
        self,
        eligible: Column,
        fraction: float,
        seed: int,
        max_count: int,
        expected_rows: float,
    ) -> Sample:
        trials_per_row, mean = _trials(fraction)
        chunks = self._groups.withColumns(
            {
                "_identity": _seeded_hash(self._identity, seed),
                "_first_trial": lit(0).cast("bigint"),
                "_trials": col("input_rows")
                * when(eligible, trials_per_row).otherwise(1),
            }
        )
        chunked = max_count * trials_per_row > _TRIALS_PER_CHUNK
        if chunked:
            parallelism = chunks.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(
                math.ceil(expected_rows / _COPIES_PER_TASK), parallelism
            )
            num_chunks_sql = f"ceil(_trials / {_TRIALS_PER_CHUNK})"
            is_oversized = col("_trials") > _TRIALS_PER_CHUNK
            shards = _split_trials(
                chunks.where(is_oversized),
                f"least({num_chunks_sql}, {_SHARDS_PER_GROUP})",
            )
            repartitioned_df = shards.repartition(
                num_partitions, "_identity", "_first_trial"
            )
            chunks = chunks.where(~is_oversized).unionByName(
                _split_trials(repartitioned_df, num_chunks_sql)
            )
        trials = col("_trials")
        copies = draws.sample_poisson_sum(
            col("_identity"), col("_first_trial"), trials, mean
        )
        return Sample(
            chunks.withColumn("copies", when(eligible, copies).otherwise(trials)),
            self._columns,
            chunked,
        )


def _split_unique_rows(
    df: DataFrame, record_id: Column, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(remaining, unique)``, where ``unique`` holds rows that match ``condition`` and have a unique ID.

    Return ``(df, None)`` if there are too many duplicate IDs to broadcast.
    """
    hash_col = unique_column_name("record", df)
    count_col = unique_column_name("times", df)
    hashed_df = df.withColumn(hash_col, with_pushdown_barrier(xxhash64(record_id)))
    duplicates = materialize(
        hashed_df.groupBy(hash_col)
        .agg(count("*").alias(count_col))
        .where(col(count_col) > 1)
    )
    if not fits_broadcast(duplicates):
        return df, None
    joined_df = hashed_df.join(broadcast(duplicates), hash_col, "left")
    is_unique = col(count_col).isNull() & condition.eqNullSafe(True)
    return joined_df.where(~is_unique).drop(hash_col, count_col), joined_df.where(
        is_unique
    ).drop(hash_col, count_col)


def _trials(fraction: float) -> tuple[int, float]:
    """Return the number of Poisson trials per row and the mean of each trial."""
    if fraction < 0:
        raise ValueError(f"the fraction must not be negative, but is {fraction}")
    num_trials = max(math.ceil(fraction / _MAX_MEAN), 1)
    return num_trials, fraction / num_trials


def _seeded_hash(record_id: Column, seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), record_id)


def _replicate_rows(df: DataFrame, copies: Column) -> DataFrame:
    return df.withColumn(
        "_copy", explode(array_repeat(lit(0), copies.cast("int")))
    ).drop("_copy")


def _split_trials(portions: DataFrame, num_chunks_sql: str) -> DataFrame:
    """Split each row's trials into about ``num_chunks_sql`` contiguous chunks. Only the first keeps ``input_rows``."""
    with_step_df = portions.withColumn(
        "_step", expr(f"ceil(_trials / {num_chunks_sql})")
    )
    chunks = with_step_df.withColumn(
        "_offset", expr("explode(sequence(0L, _trials - 1, _step))")
    )
    return chunks.withColumns(
        {
            "input_rows": expr("if(_offset = 0, input_rows, 0L)"),
            "_first_trial": expr("_first_trial + _offset"),
            "_trials": expr("least(_step, _trials - _offset)"),
        }
    ).drop("_step", "_offset")


def _warn_no_positives(label: str) -> None:
    log.warning(
        "no row has %s = 1, so there is nothing to rebalance; the rows are kept as they are",
        label,
    )


def resample(
    df: DataFrame, fraction: float, key: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample with replacement to about ``fraction`` times the input size, returning one row per copy.

    Only duplicate records are shuffled, unless every row has too many copies for its task to write.
    """
    return (
        DistinctRowCounts(df, key, in_place=lit(True)).resample(fraction, seed).rows()
    )


def oversample(
    df: DataFrame, label: str, key: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes by keeping class 0 and resampling class 1 with replacement to about the same size.

    Only class 1 is shuffled. If it has no rows, log a warning and return the data without resampling.
    """
    ratio = class_balance(df, label).first().imbalance_ratio
    encoded_df = encode_label(df, label)
    if ratio is None:
        _warn_no_positives(label)
        return encoded_df
    positive_sample = DistinctRowCounts(
        filter_by_class(encoded_df, label, 1), key
    ).resample(ratio, seed)
    return filter_by_class(encoded_df, label, 0).union(positive_sample.rows())


def count_copies(by: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count the rows in each table grouped by the ``by`` columns, naming each count column after its table."""
    flagged = (
        df.selectExpr(
            *map(quoted, by), *(f"{int(other == name)} AS {other}" for other in tables)
        )
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, flagged)
        .groupBy(*map(quoted, by))
        .agg(*(F.sum(name).alias(name) for name in tables))
    )
