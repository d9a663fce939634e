"""Read a corpus with enough partitions for text processing to use the whole cluster."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tabselect.queries.inputs import read_table
from tabselect.sources import files

# Below this size, task startup overhead exceeds the time spent processing text.
MIN_TASK_BYTES = 1 << 20

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition evenly if the file scan would leave at least half of the cores idle.

    Scoring or encoding text costs far more than shuffling it. Tables with enough files or row groups, which
    includes all large tables, are not shuffled. Neither are tables that are tiny, empty or not file-backed.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not paths or 2 * len(paths) > n_cores:
        return df
    sizes = [files.size(spark, unquote(path)) for path in paths]
    n_splits = sum(size // _ROW_GROUP_BYTES + 1 for size in sizes)
    n_partitions = min(n_cores, sum(sizes) // MIN_TASK_BYTES)
    return df.repartition(n_partitions) if n_partitions >= 2 * n_splits else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir`` and apply ``repartition_for_parallelism``."""
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))
