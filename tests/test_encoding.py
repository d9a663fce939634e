import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, lit, spark_partition_id

from tabselect.operators import encoding, joins, ordering
from tabselect.operators.encoding import (
    Codebook,
    Encoder,
    index_strings,
    slice_features,
)
from tabselect.plans.encoding import encode_strictly, store_encoder
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, executed_plan, rows_by_key, values


def codes_by_frequency(categories: list) -> dict:
    counts = Counter(value for value in categories if value is not None)
    return {
        value: float(code)
        for code, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }


@pytest.fixture(scope="module")
def letters(spark):
    return Codebook.fit(
        create_small_table(spark, [("b",), ("b",), ("a",), (None,)], "letter string"),
        ["letter"],
    )


@pytest.fixture(scope="module")
def later(spark):
    return create_small_table(
        spark, enumerate(["a", "b", "new", None, "new"]), "id int, letter string"
    )


def test_index_strings_matches_mllib_string_indexer(mini_table):
    columns = list(mini_table.categories)
    indexer = StringIndexer(
        inputCols=columns, outputCols=[f"{name}_index" for name in columns]
    )
    expected = indexer.fit(mini_table.rows).transform(mini_table.rows).drop(*columns)
    assert_same_rows(
        index_strings(mini_table.rows, columns).collect(), expected.collect()
    )


def test_frequency_ties_break_by_code_point_without_normalization(spark):
    categories = ["a", "A", "a ", "", "é", "é", "～", "\U0001f600", "z", "z"]
    codebook = Codebook.fit(
        create_small_table(spark, zip(categories), "`it's a.name` string"),
        ["it's a.name"],
    )
    assert rows_by_key(codebook.table, "category", "code") == codes_by_frequency(
        categories
    )


@pytest.mark.parametrize(
    ("unseen", "expected"),
    [("skip", {0: 1, 1: 0}), ("keep", {0: 1, 1: 0, 2: 2, 3: 2, 4: 2})],
)
def test_null_and_unseen_values_are_skipped_or_share_a_code(
    letters, later, unseen, expected
):
    assert rows_by_key(letters.encode(later, unseen), "id", "letter_index") == expected


def test_unseen_value_raises_by_default(letters, later):
    with pytest.raises(Exception, match="null or unseen category"):
        letters.encode(later).collect()


def test_strict_encoding_writes_all_rows_or_reports_invalid_categories(
    spark, letters, later, tmp_path
):
    output_path = tmp_path / "encoded"
    invalid_df = encode_strictly(letters, later, str(output_path))
    assert_same_rows(invalid_df.collect(), [("letter", "new", 2), ("letter", None, 1)])
    assert not output_path.exists()
    assert encode_strictly(letters, later.where("id < 2"), str(output_path)).isEmpty()
    assert rows_by_key(spark.read.parquet(str(output_path)), "id", "letter_index") == {
        0: 1,
        1: 0,
    }


@pytest.mark.parametrize(
    ("inline_entries", "broadcast_bytes", "broadcasts", "shuffles"),
    [(2000, 10**6, 0, 0), (10, 10**6, 2, 0), (10, 8000, 2, 2)],
    ids=["in place", "broadcast", "shuffled"],
)
def test_codes_are_consistent_across_lookup_strategies(
    spark, monkeypatch, inline_entries, broadcast_bytes, broadcasts, shuffles
):
    monkeypatch.setattr(encoding, "INLINE_ENTRIES", inline_entries)
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)

    def random_category() -> str | None:
        rare_value = str(rng.randrange(700))
        return rng.choice(["hot", "long" * 100, None, rare_value, f"={rare_value[0]}"])

    rows = [
        (row_id, rng.choice("xyz"), random_category(), random_category())
        for row_id in range(3000)
    ]
    df = create_small_table(
        session, rows, "id int, few string, many string, more string"
    )
    encoded_df = Codebook.fit(df.where("id < 2000"), df.columns[1:]).encode(df, "keep")

    lookups = [
        codes_by_frequency(categories) for categories in list(zip(*rows[:2000]))[1:]
    ]
    expected = [
        (key, *(codes.get(val, float(len(codes))) for codes, val in zip(lookups, vals)))
        for key, *vals in rows
    ]
    assert_same_rows(encoded_df.collect(), expected)
    plan = executed_plan(encoded_df)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin [_value")) == (
        broadcasts,
        shuffles,
    )


@pytest.mark.parametrize(
    "dominant", ["new", "999", "long" * 100], ids=["unseen", "rare in training", "long"]
)
def test_non_broadcast_hot_key_is_spread_across_partitions_without_aqe(
    spark, monkeypatch, dominant
):
    monkeypatch.setattr(encoding, "INLINE_ENTRIES", 10)
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 8000)
    monkeypatch.setattr(joins, "HOT_ROWS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    names = [*map(str, range(1000)), "long" * 100]
    codebook = Codebook.fit(
        create_small_table(session, zip(names), "name string"), ["name"]
    )
    skewed_df = session.range(0, 50_000, 1, 8).selectExpr(
        f"if(id < 500, string(id), '{dominant}') AS name"
    )
    counts = (
        codebook.encode(skewed_df, "keep")
        .groupBy(spark_partition_id(), "name_index")
        .count()
        .collect()
    )
    hot_key_counts = [
        count
        for _, code, count in counts
        if code == codes_by_frequency(names).get(dominant, len(names))
    ]
    assert sum(hot_key_counts) == 49_500 and max(hot_key_counts) <= 25_000


def test_large_inline_dictionary_is_split_into_small_buckets(spark):
    names_df = spark.range(encoding.INLINE_ENTRIES).selectExpr(
        "concat('name', id) AS name"
    )
    encoded_df = Codebook.fit(names_df, ["name"]).encode(names_df)
    assert sorted(values(encoded_df, "name_index")) == list(
        range(encoding.INLINE_ENTRIES)
    )
    buckets = re.findall(r"\[name[^]]*\]", executed_plan(encoded_df))
    assert len(buckets) > 500 and max(bucket.count("name") for bucket in buckets) < 16


def test_saved_encoder_reproduces_vectors_from_raw_rows(
    spark, mini_flights, mini_table, tmp_path
):
    store_encoder(
        mini_table,
        str(tmp_path / "codes [1]"),
        ["DepTime", "Tail_Number_index", "Month"],
    )
    encoder = Encoder.load(spark, str(tmp_path / "codes [1]"))
    vectors_df = encoder.vectors(encoder.fill(mini_flights), keep=["_c0"])
    assert encoder.features == ("DepTime", "Tail_Number_index", "Month")
    assert [
        rows_by_key(vectors_df, "_c0", "features")[row_id] for row_id in (0, 7)
    ] == [[900, 0, 1], [0, 4, 3]]
    sliced_col = slice_features(
        col("features"), encoder.features, ["Month", "DepTime"]
    ).alias("part")
    assert values(vectors_df.where("_c0 = 0").select(sliced_col), "part") == [[1, 900]]


def test_encoder_fits_without_categorical_features_or_rows(mini_table):
    assert Encoder.fit(mini_table, ["Month"]).columns(mini_table.rows).count() == 10
    empty_encoder = Encoder.fit(mini_table.where(lit(False)))
    assert set(values(empty_encoder.columns(mini_table.rows), "Airline_index")) == {0}


def test_wide_table_codegen_stays_under_jit_method_size_limit(spark, capsys):
    df = spark.range(9).selectExpr(
        *(f"string(id div 3 + {i}) AS text{i}" for i in range(10, 40))
    )
    encoded_df = Codebook.fit(df, df.columns).encode(df, "keep")
    assert sorted(map(tuple, encoded_df.collect())) == [
        (row_id // 3,) * 30 for row_id in range(9)
    ]
    encoded_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
