"""Readers for the query input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabselect.flights import EXAMPLE_KEY, FLIGHT_KEY, LABEL
from tabselect.operators.roles import LabelledTable
from tabselect.operators.training import prepare_model_input
from tabselect.sources import files


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_labelled_flights(
    spark: SparkSession, data_dir: str, fill: bool = True
) -> LabelledTable:
    """Read all flights, with cancellation as the label."""
    return LabelledTable.of(
        read_table(spark, data_dir, "flights"), LABEL, FLIGHT_KEY, fill=fill
    )


def read_examples(spark: SparkSession, data_dir: str, split: str) -> LabelledTable:
    """Read and sanitise the prepared ``train`` or ``test`` split."""
    return prepare_model_input(
        read_table(spark, data_dir, f"{split}_rows"), LABEL, EXAMPLE_KEY
    )
