import pytest
from pyspark.sql.functions import spark_partition_id

from tabselect.operators import joins
from tests.comparison import assert_same_rows, executed_plan, values


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with auto-broadcast and AQE disabled, so only salting can mitigate key skew."""
    monkeypatch.setattr(joins, "HOT_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def skewed_tables(session):
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN NULL ELSE id END AS key"
    lookup_df = session.range(0, 3000, 2).selectExpr("int(id) AS key", "-id AS x")
    return session.range(0, 9000, 1, 16).selectExpr(key_expr, "0 AS _salt"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"),
    [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")],
)
def test_lookup_join_matches_plain_join_for_each_strategy(
    session, monkeypatch, how, broadcast_bytes, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    skewed_df, lookup_df = skewed_tables(session)
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert strategy in executed_plan(joined_df)


def test_salted_join_spreads_duplicate_hot_key_rows_and_null_keys(session):
    counts_df = (
        joins.salted_join(*skewed_tables(session), "key", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(values(counts_df, "count")) < 1500
