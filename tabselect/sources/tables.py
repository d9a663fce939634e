"""Read and write job inputs and outputs as typed CSV and Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabselect.sources import files

# RFC 4180 CSV: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for reading CSV written by this library. Fields may contain line breaks. Null is written as an empty
# field and the empty string as "", which Spark distinguishes only if nullValue is set to some other sentinel.
OUTPUT_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\0null\0",
}

_SCHEMA_FILE = "_schema.json"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, each with a header.

    A folder written by ``write_csv`` defaults to its saved schema. Other inputs use ``schema``, or infer one
    in an extra pass, and fail on records with too few or too many fields. They also fail on quoted line
    breaks unless ``multi_line`` is set, in which case each file is read by a single task.
    """
    schema_file = files.join(path, _SCHEMA_FILE)
    if files.is_folder(spark, path) and files.exists(spark, schema_file):
        schema = schema or StructType.fromJson(files.read_json(spark, schema_file))
        return spark.read.options(**OUTPUT_CSV_OPTIONS).csv(
            files.escape_glob(path), schema
        )
    # Disable column pruning, which would stop the parser from checking each record's field count.
    reader = spark.read.options(
        **CSV_DIALECT, mode="FAILFAST", columnPruning=False, multiLine=multi_line
    )
    return reader.csv(path, schema, header=True, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a new folder of CSV files with headers and return the stored table. Fails if the path exists.

    The schema is saved in a hidden sidecar file, which other CSV readers ignore.
    """
    df.write.options(**CSV_DIALECT).csv(path, header=True, lineSep="\n")
    files.write_json(
        df.sparkSession, files.join(path, _SCHEMA_FILE), df.schema.jsonValue()
    )
    return df.sparkSession.read.options(**OUTPUT_CSV_OPTIONS).csv(
        files.escape_glob(path), df.schema
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return the stored table. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table from a literal path, without glob expansion."""
    return spark.read.parquet(files.escape_glob(path))


def write_feature_list(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write feature names, one per line and in order, to a single text file in a new folder."""
    rows = [("\n".join(names),)] if names else []
    create_small_table(spark, rows, "names string").write.text(path)


def read_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Read feature names from a text file or a folder written by ``write_feature_list``."""
    row = spark.read.text(files.escape_glob(path), wholetext=True).first()
    return [name for name in row.value.splitlines() if name] if row else []


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of per-feature or per-model results, using Arrow so that reads need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def settled(df: DataFrame) -> DataFrame:
    """Collect per-feature or per-model results into a local DataFrame to avoid rescanning the source on reuse."""
    return create_small_table(df.sparkSession, df.collect(), df.schema)
