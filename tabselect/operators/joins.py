"""Skew-resistant many-to-one joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tabselect.functions.columns import column, unique_column_name
from tabselect.sources.scratch import materialize

HOT_ROWS = 200_000
MAX_HOT_KEYS = 1_000
BROADCAST_BYTES = 32 << 20
_EXPECTED_SAMPLES_PER_HOT_KEY = 50
_BYTES_PER_ENTRY = 32


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the ``xxhash64`` of the most frequent keys estimated by sampling to have at least ``HOT_ROWS`` rows."""
    fraction = min(_EXPECTED_SAMPLES_PER_HOT_KEY / HOT_ROWS, 1.0)
    sample_df = (
        rows.select(column(key).alias("key"))
        .sample(fraction, seed=0)
        .where("key IS NOT NULL")
    )
    hot_keys_df = (
        sample_df.groupBy(xxhash64("key").alias("hash"))
        .count()
        .where(col("count") >= HOT_ROWS * fraction)
    )
    return [row.hash for row in hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_key_hashes: Sequence | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot and null keys to spread their rows across the shuffle partitions.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If ``hot_key_hashes`` is omitted, ``find_hot_keys``
    computes it in an extra pass over the key column; it never affects the result. The salt is derived from the
    input partition ID, which also separates duplicate rows and is stable across task retries.
    """
    hot_key_hashes = (
        find_hot_keys(rows, key) if hot_key_hashes is None else hot_key_hashes
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name("salt", rows, lookup_df)
    # Equal keys of different types hash differently, so cast both sides to the key type of ``rows`` before hashing.
    is_hot = xxhash64(
        column(key).try_cast(rows.select(column(key)).schema[0].dataType)
    ).isin(list(hot_key_hashes))
    row_salt = when(
        column(key).isNull() | is_hot, spark_partition_id() % num_partitions
    ).otherwise(0)
    lookup_salts = explode(
        sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    )
    return (
        rows.withColumn(salt_col, row_salt)
        .join(lookup_df.withColumn(salt_col, lookup_salts), [key, salt_col], how)
        .drop(salt_col)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated uncompressed size is at most ``BROADCAST_BYTES``."""
    size_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_ENTRY)
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Materialize the lookup table and broadcast it to avoid a shuffle, or use ``salted_join`` if it is too large."""
    lookup_df = materialize(lookup_df)
    return (
        rows.join(broadcast(lookup_df), [key], how)
        if fits_broadcast(lookup_df)
        else salted_join(rows, lookup_df, key, how)
    )
