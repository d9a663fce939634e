from math import inf, nan

import numpy as np
import pytest

from tabselect.operators import profiling
from tabselect.operators.roles import LabelledTable
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, rows_by_key


def test_describe_columns_reports_feature_position_and_null_count(mini_flights):
    profiles = rows_by_key(
        profiling.describe_columns(mini_flights, "Cancelled"), "column_name"
    )
    assert tuple(profiles["DepTime"]) == ("DepTime", 6, "number", 2, 3)
    assert tuple(profiles["Diverted"]) == ("Diverted", 5, "ignored", None, 1)


def test_null_and_non_finite_values_are_counted_separately(spark):
    rows = [("", nan, True), (None, -inf, True), ("unknown", None, None)]
    table = LabelledTable.of(
        create_small_table(spark, rows, "text string, x double, y boolean"),
        "y",
        fill=False,
    )
    assert_same_rows(
        profiling.missing_by_class(table).collect(),
        [
            ("text", 1, 2, 1, 0, 0.5),
            ("text", 0, 1, 0, 0, 0.0),
            ("x", 1, 2, 0, 2, 0.0),
            ("x", 0, 1, 1, 0, 1.0),
        ],
    )


def test_detects_label_leakage_when_only_positives_have_missing_values(mini_table):
    leaks = rows_by_key(profiling.scan_label_leaks(mini_table), "feature")
    assert tuple(leaks["DepTime"])[1:] == (0, 1, 1)
    assert tuple(leaks["Year"])[1:] == (0.5, None, 0)


def test_cardinality_estimate_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    df = spark.range(60_000).selectExpr(
        "repeat('x', id % 3) AS few", "id % 10000 AS limit", "id / 7 AS many", "0 AS y"
    )
    estimates = rows_by_key(
        profiling.estimate_cardinality(LabelledTable.of(df.coalesce(1), "y")),
        "column_name",
    )
    assert tuple(estimates["few"]) == ("few", "category", 3, False)
    assert tuple(estimates["limit"]) == ("limit", "number", 10_000, False)
    assert estimates["many"].over_limit and estimates[
        "many"
    ].distinct_values == pytest.approx(60_000, rel=0.05)
    duplicated_table = LabelledTable.of(df.union(df).repartition(5), "y")
    assert (
        rows_by_key(profiling.estimate_cardinality(duplicated_table), "column_name")
        == estimates
    )


def test_cut_points_are_observed_values_near_target_quantiles(spark):
    df = spark.range(20_000).selectExpr(
        "exp(id % 9973 / 500) AS skewed", "if(id % 10 = 0, id, 0) AS mostly_zero"
    )
    pdf = df.toPandas()
    cuts = profiling.quantile_cuts(df, df.columns).collect()
    assert sorted(cut.cut_no for cut in cuts) == sorted(2 * list(range(1, 32)))
    for feature, cut_no, value in cuts:
        assert value in pdf[feature].to_numpy()
        assert (
            np.mean(pdf[feature] < value) - 0.002
            <= cut_no / 32
            <= np.mean(pdf[feature] <= value) + 0.002
        )


def test_overlap_counts_test_rows_once_by_key_and_by_values(spark):
    schema = "key int, x double, y int"
    train_df = create_small_table(
        spark, [(1, 1.0, 1), (1, 1.0, 1), (2, 2.0, 0), (3, 3.0, 0)], schema
    )
    test_df = create_small_table(
        spark, [(1, 1.0, 1), (1, 1.0, 1), (3, 3.0, 1), (8, 2.0, 0), (9, 9.0, 0)], schema
    )
    overlap_df = profiling.measure_overlap(train_df, test_df, ["x"], "y", "key")
    assert_same_rows(
        overlap_df.collect(), [(1, 3, 2, 3, 2, 2 / 3), (0, 2, 2, 0, 1, 0.5)]
    )


def test_sanitized_value_counts_match_manual_calculation(spark):
    sizes = [-1.0, float("-inf"), float("inf"), float("nan"), None, 0.0, 2.5, 2.5]
    df = create_small_table(
        spark, [*((size, 1) for size in sizes), (-3.0, None)], "size double, y int"
    )
    counts_df = profiling.count_sanitized_values(LabelledTable.of(df, "y", fill=False))
    assert_same_rows(
        counts_df.collect(),
        [("size", 1, 8, 2, 2, 1, 5 / 8), ("size", 0, 1, 1, 0, 0, 1.0)],
    )
