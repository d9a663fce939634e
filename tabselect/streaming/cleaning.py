"""Clean raw CSV files as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabselect import flights
from tabselect.operators.cleaning import UNKNOWN, clean
from tabselect.sources.raw_csv import stream_raw_csv
from tabselect.streaming import runtime


def clean_landing_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each file once and append its cleaned rows, with their ``file_name``, to the result table."""
    cleaned_df = clean(stream_raw_csv(spark, folder, schema, files_per_batch))
    return runtime.start(runtime.append_writer(cleaned_df, output), output, interval)


def flight_load_report(flights_df: DataFrame) -> DataFrame:
    """Count loaded flights, cancellations, missing labels and unknown tail numbers per ``file_name``."""
    return flights_df.groupBy("file_name").agg(
        count("*").alias("flights_loaded"),
        count_if(flights.LABEL).alias("cancelled_flights"),
        count_if(col(flights.LABEL).isNull()).alias("missing_labels"),
        count_if(col("tail_number") == UNKNOWN).alias("unknown_tails"),
    )
