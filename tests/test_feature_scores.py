from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabselect.operators import selection
from tabselect.operators.correlation import (
    correlation_matrix,
    feature_correlations,
    select_label_correlations,
    label_correlations_by,
    pivot_correlation_matrix,
)
from tabselect.operators.moments import class_moments, fisher_scores, numeric_scores
from tabselect.operators.roles import LabelledTable
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, rows_by_key, values

SCORES = (
    "statistic",
    "dof",
    "p_value",
    "correlation",
    "fisher_score",
    "mean_absolute_difference",
)
EXPECTED = {
    "Airline_index": (3.650794, 2, 0.161154, 0.604218, None, None),
    "Tail_Number_index": (7.619048, 4, 0.106573, 0.771517, None, None),
    "DepTime": (10.0, 7, 0.188573, -0.823842, 6.035714, 910.3),
    "DepDelay": (6.428571, 6, 0.376930, -0.318665, 0.322928, 8.7),
    "Distance": (6.825397, 6, 0.337297, -0.228843, 0.111111, 469.7),
    "Year": (0.0, 0, 1.0, None, None, 2019.7),
    "Month": (3.650794, 3, 0.301725, 0.575302, 1.213564, 2.4),
}


def generate_table(spark, num_rows: int, *column_exprs: str) -> LabelledTable:
    return LabelledTable.of(
        spark.range(0, num_rows, 1, 7).selectExpr(*column_exprs), "y"
    )


def test_feature_scores_match_expected_values(mini_table):
    scores = rows_by_key(selection.feature_scores(mini_table), "feature")
    assert scores.keys() == EXPECTED.keys()
    for feature, expected in EXPECTED.items():
        assert [scores[feature][name] for name in SCORES] == pytest.approx(
            expected, abs=1e-6
        ), feature


def test_row_based_scores_match_count_based_scores(mini_table):
    scores = rows_by_key(numeric_scores(mini_table), "feature")
    for feature in mini_table.numbers:
        assert [scores[feature][name] for name in SCORES[3:]] == pytest.approx(
            EXPECTED[feature][3:], abs=1e-6
        )
    assert [
        scores[feature].mean_gap for feature in mini_table.numbers
    ] == pytest.approx([1300, 10, 100, 0, 29 / 21])


def test_correlation_matrix_matches_label_correlations(mini_table):
    actual = rows_by_key(
        select_label_correlations(feature_correlations(mini_table), "Cancelled"),
        "feature",
        "correlation",
    )
    assert actual == pytest.approx(
        {feature: scores[3] for feature, scores in EXPECTED.items()}, abs=1e-6
    )


def test_zero_variance_gives_null_scores_across_partitions(spark):
    table = generate_table(
        spark,
        1001,
        "0.1D AS constant",
        "if(id % 3 = 0, 0.7D, 0.1D) AS by_class",
        "id % 3 = 0 AS y",
    )
    for scores_df in (numeric_scores(table), selection.feature_scores(table)):
        actual = scores_df.select("feature", "fisher_score", "correlation").collect()
        assert_same_rows(actual, [("constant", None, None), ("by_class", None, 1.0)])


def test_moments_ignore_null_and_non_finite_values(spark):
    rows = [(1.0, 0), (3.0, 0), (nan, 0), (None, 0), (inf, 1)]
    table = LabelledTable.of(
        create_small_table(spark, rows, "x double, y int"), "y", fill=False
    )
    moments_df = class_moments(table).select(
        "class", "n_values", "mean_value", "sample_variance"
    )
    assert_same_rows(moments_df.collect(), [(0, 2, 2.0, 2.0), (1, 0, None, None)])


def test_single_row_class_has_no_fisher_score(mini_table):
    assert fisher_scores(mini_table.where(col("row_id") <= 7)).isEmpty()


@pytest.mark.parametrize("rows", [7, 0], ids=["one class", "no rows"])
def test_scores_show_no_association_with_constant_label(mini_table, rows):
    scores_df = selection.feature_scores(mini_table.where(col("row_id") < rows))
    assert {tuple(row) for row in scores_df.select(*SCORES[:5]).collect()} == {
        (0.0, 0, 1.0, None, None)
    }


def test_correlation_matrix_matches_numpy_at_any_offset_and_scale(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(25_000, 3)) @ rng.normal(size=(3, 3)) * [1, 1e-9, 1e3] + [
        1e9,
        0,
        0,
    ]
    data = data[np.argsort(data[:, 2])]
    df = create_small_table(
        spark, data.tolist(), "`far.off` double, tiny double, sorted double"
    )
    df = df.withColumn("flat", lit(0.1))
    for partitioned_df in (df.coalesce(1), df.repartitionByRange(5, "sorted")):
        matrix = (
            pivot_correlation_matrix(
                correlation_matrix(partitioned_df, df.columns), df.columns
            )
            .toPandas()
            .set_index("feature")
        )
        assert list(matrix.index) == list(matrix.columns) == df.columns
        assert matrix.to_numpy(float)[:3, :3] == pytest.approx(
            np.corrcoef(data.T), abs=1e-7
        )
        assert matrix["flat"].isna().all() and matrix.loc["flat"].isna().all()


def test_grouped_and_overall_correlations_match_pandas(spark):
    table = generate_table(
        spark,
        600,
        "nullif(id % 3, 0) AS part",
        "id % 11 + id % 3 * 9 AS x",
        "id % 11 + id % 3 > 8 AS y",
    )
    pdf = table.rows.toPandas()
    actual_df = (
        label_correlations_by(table, ["part"]).where("feature = 'x'").drop("feature")
    )
    expected = [
        (key, len(group), group.x.corr(group.y), pdf.x.corr(pdf.y))
        for key, group in pdf.groupby("part")
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_selectors_choose_same_features_individually_and_combined(mini_table):
    expected = {
        "chi_square": ["Airline_index", "Tail_Number_index"],
        "correlation": ["DepTime", "Tail_Number_index"],
        "fisher": ["DepTime", "Month"],
        "mad": ["Year", "DepTime"],
    }
    assert selection.choose_features(mini_table, dict.fromkeys(expected, 2)) == expected
    for selector in ("chi_square", "fisher"):
        assert selection.choose_features(mini_table, {selector: 2}) == {
            selector: expected[selector]
        }


def test_undefined_scores_rank_last_or_are_excluded(mini_table):
    selected = selection.choose_features(mini_table, {"correlation": 99, "fisher": 99})
    assert selected["correlation"][-1] == "Year"
    assert "Year" not in selected["fisher"]


def test_tied_features_rank_in_column_order(spark):
    table = generate_table(
        spark,
        3000,
        *(f"sqrt(id) AS {name}" for name in "dcba"),
        "id % 7 < id / 1000 AS y",
    )
    selected = selection.choose_features(table)
    assert all(features == list("dcba") for features in selected.values())


def test_feature_is_redundant_even_if_higher_ranked_correlated_feature_is_dropped(
    spark,
):
    correlations = {
        "ay": 0.9,
        "by": -0.8,
        "cy": 0.7,
        "dy": None,
        "ab": -0.9,
        "bc": 0.95,
        "ac": 0.5,
    }
    cells = [
        (
            "abcdy".index(a),
            "abcdy".index(b),
            a,
            b,
            1.0 if a == b else correlations.get(a + b, correlations.get(b + a)),
        )
        for a in "abcdy"
        for b in "abcdy"
    ]
    schema = "position_a int, position_b int, feature_a string, feature_b string, correlation double"
    matrix_df = create_small_table(spark, cells, schema)
    assert_same_rows(
        selection.flag_redundant_features(matrix_df, "y", 4).collect(),
        [
            ("a", 1, True, None),
            ("b", 2, False, "a"),
            ("c", 3, False, "b"),
            ("d", 4, True, None),
        ],
    )
