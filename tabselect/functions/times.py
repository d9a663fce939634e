"""Timestamp conversions that are independent of the session time zone. ``TIMESTAMP_NTZ`` is treated as UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.types import TimestampNTZType

from tabselect.functions.columns import quoted

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(df: DataFrame, timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    if isinstance(df.schema[timestamp_col].dataType, TimestampNTZType):
        return expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {quoted(timestamp_col)})")
    return unix_micros(quoted(timestamp_col))


def utc_date(df: DataFrame, timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    if isinstance(df.schema[timestamp_col].dataType, TimestampNTZType):
        return expr(f"date({quoted(timestamp_col)})")
    return expr(
        f"date(timestampadd(MICROSECOND, unix_micros({quoted(timestamp_col)}), {_EPOCH}))"
    )
