"""Helpers for inspecting Spark results and comparing them with DuckDB or brute-force reference results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabselect.sources.scratch import get_shared_folder

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error does not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} instead of {expected.columns} {types}"
    assert_same_rows(df.collect(), expected.fetchall())


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in row order."""
    return [row[column] for row in df.collect()]


def rows_by_key(df: DataFrame, key: str, column: str | None = None) -> dict:
    """Collect rows, or just their ``column`` values, into a dict indexed by the unique ``key`` column."""
    rows = df.collect()
    result = {row[key]: row[column] if column else row for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    pos_scores = scores[labels == 1]
    neg_scores = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(neg_scores, pos_scores, side) for side in ("left", "right")
    )
    return float(np.mean(num_below + num_at_or_below) / 2 / len(neg_scores))


def best_single_feature_auc(labels: ArrayLike, features: pd.DataFrame) -> float:
    """Return the highest ROC AUC from using any single feature, or its negation, as the score."""
    return max(
        0.5 + abs(pairwise_auc(labels, scores) - 0.5) for _, scores in features.items()
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of every task after it has emitted them."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scratch_files(spark: SparkSession) -> set[Path]:
    """Return all paths under the session's shared scratch folder."""
    return set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("*"))
