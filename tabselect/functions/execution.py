"""Helpers that tune the physical plan without shuffling data or changing the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_MAX_SUMMARY_PARTITIONS = 20_000
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def coalesce_for_summaries(df: DataFrame) -> DataFrame:
    """Cap the partition count of a DataFrame with very many partitions.

    Intended for scans where every task emits a fixed-size sketch or matrix. Merging those then costs no more
    for a million input files than for twenty thousand.
    """
    return df.coalesce(
        max(
            _MAX_SUMMARY_PARTITIONS, 2 * df.sparkSession.sparkContext.defaultParallelism
        )
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, leaving rows and partitions unchanged.

    Spark fuses consecutive operators into one Java method. On a wide table it quickly exceeds 8,000 bytes,
    and the JVM then interprets it instead of JIT-compiling it, which is several times slower.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression in a generator to block predicate pushdown without changing its value.

    Otherwise Spark re-evaluates an expensive expression in every downstream filter that references its column.
    """
    return explode(array(value))
