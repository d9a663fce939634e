"""Jobs that convert raw CSV exports into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import NumericType, StructType

from tabselect.functions.columns import quoted
from tabselect.operators.cleaning import Types, clean
from tabselect.sources import files
from tabselect.sources.raw_csv import validate_lines, read_raw_csv
from tabselect.sources.tables import write_csv


def clean_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    schema: StructType | None = None,
    types: Types = NumericType,
) -> DataFrame:
    """Parse raw CSV files, drop unnamed columns, fill missing values and write CSV to a new directory.

    With an explicit schema, this runs in a single pass with no shuffle. Returns the written table.
    """
    files.require_absent(spark, output)
    return write_csv(clean(read_raw_csv(spark, source, schema), types), output)


def quarantine_invalid_lines(
    lines_df: DataFrame, schema: StructType, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed rows, and quarantine invalid lines with their raw text and rejection reason.

    A single write produces the ``line_status=sound`` and ``line_status=faulty`` partitions under ``output``, so each
    non-empty data line is parsed once and written to exactly one of them. Returns the valid and invalid tables.
    """
    spark = lines_df.sparkSession
    files.require_absent(spark, output)
    is_valid = col("reason").isNull()
    source_cols = [quoted(name) for name in lines_df.columns if name != "line_text"]
    error_cols = ["field_count", "reason", "bad_column", "line_text"]
    validated_df = (
        validate_lines(lines_df, schema)
        .withColumns(
            {
                "record": when(is_valid, col("record")),
                "line_text": when(~is_valid, col("line_text")),
            }
        )
        .select(
            *source_cols,
            *error_cols,
            "record.*",
            when(is_valid, "sound").otherwise("faulty").alias("line_status")
        )
    )
    validated_df.write.partitionBy("line_status").parquet(output)
    written_df = spark.read.schema(validated_df.schema).parquet(
        files.escape_glob(output)
    )
    return (
        written_df.where("line_status = 'sound'").select(
            *source_cols, *map(quoted, schema.names)
        ),
        written_df.where("line_status = 'faulty'").select(*source_cols, *error_cols),
    )
