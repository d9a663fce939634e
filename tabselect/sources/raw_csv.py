"""Read raw CSV exports that have one record per line, a header in each file, and possibly malformed rows.

Fields are first read as strings, by position. Missing trailing fields become null, extra fields are
discarded, and values that are empty or cannot be parsed as the column type become null. Only blank lines
are dropped. Folders are read recursively, and large files are split and read in parallel.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabselect.functions import parsing
from tabselect.functions.columns import posexplode_columns, quoted
from tabselect.sources import files
from tabselect.sources.scratch import materialize
from tabselect.sources.tables import CSV_DIALECT, create_small_table

_HEADER_LINE = 1
_HEADER_KEY = "header"
_FILE_OPTIONS = {**CSV_DIALECT, "header": "true", "recursiveFileLookup": "true"}


def _text_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names and every type set to string."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def _with_record(df: DataFrame, fields: Column, schema: StructType) -> DataFrame:
    """Add the struct of raw string fields as ``_text`` and its values parsed to ``schema`` as ``record``.

    Fields of the same type are parsed in a single ``transform``. With one expression per column, the
    generated code for a wide file would be too large for the JVM to compile.
    """
    df = df.withColumn("_text", fields)
    field_exprs = {name: f"_text.{quoted(name)}" for name in schema.names}
    dtypes = dict.fromkeys(
        field.dataType for field in schema if field.dataType != StringType()
    )
    parsed_arrays = {}
    for dtype in dtypes:
        array_col, names = f"_typed{len(parsed_arrays)}", [
            field.name for field in schema if field.dataType == dtype
        ]
        elements_sql = ", ".join(field_exprs[name] for name in names)
        parsed_arrays[array_col] = F.expr(
            f"transform(array({elements_sql}), text -> {parsing.parse('text', dtype)})"
        )
        field_exprs.update(
            {name: f"{array_col}[{index}]" for index, name in enumerate(names)}
        )
    record_sql = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in field_exprs.items()
    )
    return (
        df.withColumns(parsed_arrays)
        .withColumn("record", F.expr(f"struct({record_sql})"))
        .drop(*parsed_arrays)
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer column names from the header and column types from a full scan of the data.

    Each column gets the narrowest type that fits all its non-empty values, so one unparseable value makes
    it a string. Blank names become ``_c<position>`` and duplicate names are suffixed with their position.
    The unsuffixed name is kept in the field metadata.
    """
    header = spark.read.options(**_FILE_OPTIONS).csv(path, header=False).first() or ()
    raw_names = [
        raw_name or f"_c{position}" for position, raw_name in enumerate(header)
    ]
    positional_schema = StructType(
        [
            StructField(f"_c{position}", StringType())
            for position in range(len(raw_names))
        ]
    )
    raw_df = spark.read.options(**_FILE_OPTIONS).csv(path, positional_schema)
    type_ranges = (
        raw_df.select(posexplode_columns(raw_df.columns, "string"))
        .where("value IS NOT NULL")
        .select("position", F.expr(parsing.narrowest_type("value")).alias("narrowest"))
        .groupBy("position")
        .agg(F.min("narrowest"), F.max("narrowest"))
    )
    types = {
        position: parsing.common_type(lowest, highest)
        for position, lowest, highest in type_ranges.collect()
    }
    ddl = ", ".join(
        f"{name} {types.get(position, 'string')}"
        for position, name in enumerate(raw_df.columns)
    )
    fields = zip(
        _deduplicate_column_names(raw_names), StructType.fromDDL(ddl), raw_names
    )
    return StructType(
        [
            StructField(name, field.dataType, metadata={_HEADER_KEY: raw_name})
            for name, field, raw_name in fields
        ]
    )


def _deduplicate_column_names(raw_names: list[str]) -> list[str]:
    name_counts = Counter(raw_name.lower() for raw_name in raw_names)
    unique_names, used_names = [], set(name_counts)
    for position, name in enumerate(raw_names):
        if name_counts[name.lower()] > 1:
            while name.lower() in used_names:
                name += str(position)
            used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per column with its position, original header name and type."""
    rows = [
        (
            position,
            field.metadata.get(_HEADER_KEY, field.name),
            field.dataType.simpleString(),
        )
        for position, field in enumerate(schema)
    ]
    return create_small_table(
        spark, rows, "column_position int, column_name string, column_type string"
    )


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a raw CSV export as typed rows, inferring the schema if none is given."""
    schema = schema or infer_schema(spark, path)
    raw_df = spark.read.options(**_FILE_OPTIONS).csv(path, _text_schema(schema))
    return _with_record(raw_df, struct("*"), schema).select("record.*")


def stream_raw_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed rows from the CSV files in a landing folder.

    Each row includes ``file_name``, the path of its source file relative to the folder.
    """
    reader = spark.readStream.options(**_FILE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    file_name_expr = f"substring({path_expr}, {len(files.qualify_path(spark, folder)) + 2}) AS file_name"
    raw_df = reader.csv(folder, _text_schema(schema)).selectExpr(
        file_name_expr, "struct(*) AS fields"
    )
    return _with_record(raw_df, col("fields"), schema).select("file_name", "record.*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line with its ``line_id``, ``file_name``, ``line_no`` (1-based per file) and ``line_text``.

    Spark splits a large file into blocks and assigns consecutive ids within each block. Cumulative line
    counts give each block's offset, which avoids sending a whole file through a single task.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line_text"),
    )
    # Blocks and ids depend on the cluster size, so materialize them before they are used twice.
    lines = materialize(lines)
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("shift")
    )
    return lines.join(materialize(offsets), ["file_name", "block"]).select(
        "line_id",
        "file_name",
        (col("line_id") + col("shift")).alias("line_no"),
        "line_text",
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each non-empty data line against a schema. Requires ``line_no`` and ``line_text`` columns.

    Adds the typed ``record``, the ``field_count`` and, for invalid lines, a ``reason``: ``too_few_fields``,
    ``too_many_fields`` or ``bad_value``. For ``bad_value``, ``bad_column`` names the first unparseable field.
    """
    names = [quoted(name) for name in schema.names]
    invalid_flags = ", ".join(
        f"_text.{name} IS NOT NULL AND record.{name} IS NULL" for name in names
    )
    first_invalid_col = get(
        lit(schema.names),
        F.expr(f"cast(array_position(array({invalid_flags}), true) AS int) - 1"),
    )
    field_count = col("field_count")
    data_lines = lines.where(
        (col("line_no") != _HEADER_LINE) & (col("line_text") != "")
    )
    return (
        _with_record(
            data_lines,
            from_csv("line_text", _text_schema(schema).toDDL(), CSV_DIALECT),
            schema,
        )
        .withColumn("field_count", F.expr(parsing.field_count("line_text")))
        .withColumn("bad_column", when(field_count == len(names), first_invalid_col))
        .withColumn(
            "reason",
            when(field_count < len(names), "too_few_fields")
            .when(field_count > len(names), "too_many_fields")
            .when(col("bad_column").isNotNull(), "bad_value"),
        )
        .drop("_text")
    )
