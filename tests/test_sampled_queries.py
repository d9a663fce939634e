"""Tests for sampled and approximate queries: exact values must match DuckDB, and the rest must be within tolerance."""

from math import sqrt

import pytest

from tabselect.flights import CORRELATION_FEATURES, FEATURE_SETS
from tabselect.queries import evaluation, profiling, sampling, selection
from tabselect.queries import sql_parts as sql
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return data_dir(request.param)


def encoded_flights(tables: str):
    """Return each distinct flight with its encoded features, label and row count."""
    columns = ", ".join(
        f"features[{index}] AS {name}" for index, name in enumerate(sql.FEATURES, 1)
    )
    statement = f"SELECT row_id, {columns}, y AS cancelled, count(*) AS input_rows FROM vectors GROUP BY ALL"
    return (
        connect(tables)
        .sql(f"WITH {sql.FILLED}, {sql.VECTORS} {statement}")
        .df()
        .set_index("row_id")
        .sort_index()
    )


def assert_balanced(cancelled, input_rows, copies) -> None:
    negative_count = input_rows[cancelled == 0].sum()
    assert (copies == input_rows)[cancelled == 0].all()
    assert abs(copies[cancelled == 1].sum() - negative_count) <= 5 * sqrt(
        negative_count
    )


def assert_balanced_and_split(result, flights) -> None:
    copies = result.train_copies + result.test_copies
    assert_balanced(result.cancelled, flights.input_rows, copies)
    assert abs(result.train_copies.sum() - 0.7 * copies.sum()) <= 2.5 * sqrt(
        copies.sum()
    )


def index_by_flight(df):
    return df.toPandas().set_index("row_id").sort_index()


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (sampling.split_chi_square_set, "chi_square"),
        (sampling.split_correlation_set, "correlation"),
    ],
)
def test_fixed_feature_sets_are_encoded_balanced_and_split(spark, tables, query, name):
    result = index_by_flight(query(spark, tables))
    flights = encoded_flights(tables)
    exact_cols = [*FEATURE_SETS[name], "cancelled", "input_rows"]
    assert (result[exact_cols] == flights[exact_cols]).all(axis=None)
    assert_balanced_and_split(result, flights)


def test_ranked_sets_contain_top_features_in_rank_order(spark, tables):
    result = index_by_flight(sampling.split_ranked_sets(spark, tables))
    flights = encoded_flights(tables)
    rankings = {
        "fisher": (selection.FISHER_RANKING_SQL, 22),
        "mad": (selection.LABEL_DISTANCE_RANKING_SQL, 30),
    }
    for name, (statement, top_k) in rankings.items():
        top_features = (
            connect(tables)
            .sql(statement)
            .df()
            .sort_values("feature_rank")
            .feature.head(top_k)
        )
        rows = result[result.feature_set == name]
        assert (
            list(map(list, rows.features)) == flights[top_features].to_numpy().tolist()
        )
        assert_balanced_and_split(rows, flights)


def test_prepare_without_leakage_fits_and_oversamples_on_training_rows_only(
    spark, tables
):
    result = index_by_flight(sampling.prepare_without_leakage(spark, tables))
    flights = encoded_flights(tables)
    train = result[result.side == "train"]
    test = result[result.side == "test"]
    exact_cols = [
        name
        for name in (*CORRELATION_FEATURES, "cancelled", "input_rows")
        if not name.endswith("_index")
    ]
    assert (result[exact_cols] == flights[exact_cols]).all(axis=None)
    assert abs(len(train) - 0.7 * len(result)) <= 2.5 * sqrt(len(result))
    assert (test.copies == test.input_rows).all()
    assert_balanced(train.cancelled, train.input_rows, train.copies)

    tail_numbers = (
        connect(tables)
        .sql(f"WITH {sql.FILLED} SELECT row_id, tail_number FROM filled")
        .df()
    )
    counts = (
        tail_numbers[tail_numbers.row_id.isin(train.index)]
        .tail_number.value_counts()
        .to_dict()
    )
    codes = {
        tail: code
        for code, tail in enumerate(
            sorted(counts, key=lambda tail: (-counts[tail], tail))
        )
    }
    expected = {
        key: codes.get(tail, len(codes))
        for key, tail in zip(tail_numbers.row_id, tail_numbers.tail_number)
    }
    assert result.tail_number_index.to_dict() == expected


def test_bootstrap_sample_is_50_percent_larger_than_input(spark, tables):
    result = index_by_flight(sampling.resample_flights(spark, tables))
    expected_size = 1.5 * result.input_rows.sum()
    assert result.input_rows.equals(encoded_flights(tables).input_rows)
    assert abs(result.copies.sum() - expected_size) <= 5 * sqrt(expected_size)


def test_bootstrap_sample_is_independent_of_file_layout(spark, data_dir, tmp_path):
    flights_df = spark.read.parquet(f"{data_dir('sf0.001')}/flights.parquet")
    flights_df.repartition(3).write.parquet(
        str(tmp_path / "flights.parquet"), compression="gzip"
    )
    samples = (
        sampling.resample_flights(spark, path).collect()
        for path in (data_dir("sf0.001"), str(tmp_path))
    )
    assert_same_rows(*samples)


def test_oversampled_table_is_balanced(spark, tables):
    result = index_by_flight(sampling.oversample_cancelled(spark, tables))
    exact_cols = ["cancelled", "input_rows"]
    assert (result[exact_cols] == encoded_flights(tables)[exact_cols]).all(axis=None)
    assert_balanced(result.cancelled, result.input_rows, result.copies)


def test_cardinalities_below_sketch_size_are_exact(spark, tables):
    expected = connect(tables).sql(
        f"""WITH {sql.FILLED}
        SELECT column_name, 'category', count(DISTINCT category), false FROM category_values GROUP BY column_name
        UNION ALL SELECT feature, 'number', count(DISTINCT value), false FROM number_values GROUP BY feature"""
    )
    assert_same_rows(
        profiling.approx_feature_cardinality(spark, tables).collect(),
        expected.fetchall(),
    )


def test_bin_boundaries_approximate_quantiles(spark, tables):
    rows = connect(tables).sql(f"WITH {sql.EXAMPLES} SELECT * FROM train").df()
    boundaries = profiling.approx_feature_bins(spark, tables).collect()
    tolerance = 0.002 + 1 / len(rows)
    assert len(boundaries) == 31 * len(sql.MODEL_FEATURES)
    for feature, index, value in boundaries:
        assert (
            (rows[feature] < value).mean() - tolerance
            <= index / 32
            <= (rows[feature] <= value).mean() + tolerance
        )


def test_binned_roc_auc_is_close_to_exact(spark, tables):
    exact_auc = {
        row[:-1]: row[-1]
        for row in connect(tables).sql(evaluation.ROC_AUC_SQL).fetchall()
    }
    binned_auc = {
        row[:-1]: row[-1] for row in evaluation.approx_roc_auc(spark, tables).collect()
    }
    assert binned_auc == pytest.approx(exact_auc, abs=0.004)
