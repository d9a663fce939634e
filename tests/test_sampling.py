import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tabselect.operators import joins, sampling
from tabselect.operators.cleaning import sanitize
from tabselect.operators.sampling import DistinctRowCounts
from tests.comparison import assert_same_rows, rows_by_key, values


def within_poisson_tolerance(count: int, expected: float) -> bool:
    """Return whether the count is within five standard deviations of the expected Poisson mean."""
    return abs(count - expected) <= 5 * math.sqrt(expected)


def test_class_balance_counts_null_labels_as_negative(spark):
    df = spark.sql("SELECT * FROM VALUES (true), (false), (false), (NULL) AS labels(y)")
    assert tuple(sampling.class_balance(df, "y").first()) == (4, 1, 3, 1, 3.0, 0.25)
    assert tuple(sampling.class_balance(df.limit(0), "y").first()) == (
        0,
        0,
        0,
        0,
        None,
        None,
    )


def test_class_weight_equals_opposite_class_fraction(mini_table):
    weights_df = (
        sampling.class_weights(mini_table.rows, "Cancelled")
        .select("Cancelled", "class_weight")
        .distinct()
    )
    assert rows_by_key(weights_df, "Cancelled", "class_weight") == pytest.approx(
        {0: 0.3, 1: 0.7}
    )


def test_splits_and_folds_are_determined_by_key(mini_table):
    df = mini_table.rows
    train_df, test_df = sampling.split(df, "row_id")
    assert (values(train_df, "row_id"), values(test_df, "row_id")) == (
        [2, 3, 5, 7, 8],
        [0, 1, 4, 6, 9],
    )
    assert values(sampling.with_fold(df, "row_id"), "fold") == [
        3,
        3,
        2,
        4,
        1,
        4,
        0,
        3,
        1,
        4,
    ]


@pytest.mark.parametrize("key", ["key", None])
def test_split_preserves_all_rows_and_keeps_duplicates_together(spark, key):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS key")
    train_counts, test_counts = (
        Counter(values(split_df, "key")) for split_df in sampling.split(df, key)
    )
    assert set(train_counts.values()) == set(test_counts.values()) == {3}
    assert len(train_counts) + len(test_counts) == 1000
    assert abs(len(train_counts) - 700) < 2.5 * math.sqrt(1000)


def test_split_handles_sanitized_wide_table_without_key(spark):
    wide_df = sanitize(
        spark.range(100).selectExpr(*(f"rand({i}) AS x{i}" for i in range(40)))
    )
    assert (
        sum(
            len(split_df.where("x0 >= 0").distinct().collect())
            for split_df in sampling.split(wide_df)
        )
        == 100
    )


def test_rejects_input_columns_that_collide_with_output_columns(spark):
    with pytest.raises(ValueError, match="side"):
        sampling.split(spark.range(1).toDF("Side"))
    with pytest.raises(ValueError, match="copies"):
        DistinctRowCounts(spark.range(1).toDF("copies"))


def test_copy_counts_are_poisson_distributed_for_unique_and_duplicate_rows(spark):
    df = spark.range(30_000).selectExpr("id % 20000 AS key")
    summary = DistinctRowCounts(df, "key").resample(1.5).summary().toPandas()
    for input_rows, group in summary.groupby("input_rows"):
        mean = 1.5 * input_rows
        frequencies = group.copies.value_counts(normalize=True)
        assert len(group) == 10_000
        for copies in range(12):
            expected = math.exp(-mean) * mean**copies / math.factorial(copies)
            assert frequencies.get(copies, 0) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("key", ["key", None])
def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, key):
    df = spark.range(2000).selectExpr(
        "least(id, 1500) AS key", "string(NULL) AS note", "double('nan') AS size"
    )

    def count_sampled_keys(input_df, seed):
        return Counter(values(sampling.resample(input_df, 0.8, key, seed), "key"))

    assert (
        count_sampled_keys(df, 1)
        == count_sampled_keys(df.orderBy(desc("key")).repartition(3), 1)
        != count_sampled_keys(df, 2)
    )


@pytest.mark.parametrize("key", ["key", None])
def test_in_place_sampling_shuffles_only_duplicate_and_sampled_rows_with_same_result(
    spark, monkeypatch, key
):
    df = spark.range(3000).selectExpr(
        "nullif(id % 2900, 5) AS key", "int(id % 2900 % 20 = 0) AS y"
    )
    expected = DistinctRowCounts(df, key).oversample("y").split().summary().collect()
    stored_dfs, materialize = [], sampling.materialize
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda frame: stored_dfs.append(materialize(frame)) or stored_dfs[-1],
    )
    for broadcast_bytes, expected_shuffled_rows in (
        (joins.BROADCAST_BYTES, 240),
        (0, 2900),
    ):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
        sample = (
            DistinctRowCounts(df, key, in_place=col("y") == 0).oversample("y").split()
        )
        assert stored_dfs[-1].count() == expected_shuffled_rows
        assert_same_rows(sample.summary().collect(), expected)
    assert any(
        row.y == 0 and row.train_copies == row.test_copies == 1 for row in expected
    )


def test_hot_key_is_fully_sampled_and_spread_across_partitions(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    sample = DistinctRowCounts(df, "key").resample(2.0).split()
    hot_key_row = sample.summary().where("key = -1").first()
    assert hot_key_row.input_rows == 30_000 and within_poisson_tolerance(
        hot_key_row.copies, 60_000
    )
    assert abs(hot_key_row.train_copies - 0.7 * hot_key_row.copies) < 2.5 * math.sqrt(
        hot_key_row.copies
    )
    row_counts = values(
        sample.rows("train_copies")
        .where("key = -1")
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(row_counts) == hot_key_row.train_copies
    assert (
        max(row_counts)
        <= 2 * hot_key_row.train_copies / spark.sparkContext.defaultParallelism
    )


def test_summary_matches_output_rows(spark):
    df = spark.range(3000).selectExpr(
        "least(id, 2500) AS key", "int(least(id, 2500) % 20 = 1) AS y"
    )
    sample = DistinctRowCounts(df, "key").oversample("y").split()
    outputs = {
        name: sample.rows(name) for name in ("copies", "train_copies", "test_copies")
    }
    assert_same_rows(
        sample.summary().collect(),
        sampling.count_copies(df.columns, input_rows=df, **outputs).collect(),
    )
    assert sample.summary().where("y = 0 AND copies <> input_rows").isEmpty()


@pytest.mark.parametrize(
    "positives", [1, 600, 9000], ids=["one", "minority", "majority"]
)
def test_oversampling_matches_negative_class_size(spark, positives):
    df = spark.range(10_000).selectExpr("id", f"id < {positives} AS y")
    class_counts = rows_by_key(
        sampling.oversample(df, "y", "id").groupBy("y").count(), "y", "count"
    )
    assert class_counts[0] == 10_000 - positives and within_poisson_tolerance(
        class_counts[1], class_counts[0]
    )


def test_oversampling_without_positives_preserves_rows_and_logs_message(spark, caplog):
    df = spark.range(20).selectExpr("id % 10 AS id", "0 AS y")
    assert_same_rows(sampling.oversample(df, "y").collect(), df.collect())
    assert_same_rows(
        DistinctRowCounts(df).oversample("y").rows().collect(), df.collect()
    )
    assert caplog.text.count("nothing to rebalance") == 2


def test_empty_samples(spark):
    assert sampling.resample(spark.range(50), 0).isEmpty()
    assert sampling.resample(spark.range(0), 3).isEmpty()
