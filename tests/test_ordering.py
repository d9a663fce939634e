import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tabselect.operators import ordering
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("rows_per_task", [100, 100_000], ids=["sliced", "whole"])
@pytest.mark.parametrize("by", [["name"], []], ids=["grouped", "ungrouped"])
def test_running_totals_match_python_reference(spark, monkeypatch, rows_per_task, by):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(1)
    names = rng.choices(["hot", None, "", "rare"], [80, 15, 4, 1], k=1500)
    rows = [(name, position, rng.randrange(5)) for position, name in enumerate(names)]

    totals, cumulative_rows = Counter(), []
    for name, position, amount in reversed(rows):
        group = name if by else None
        totals[group] += amount
        cumulative_rows.append((group, (name, position, amount, totals[group])))

    df = create_small_table(
        spark, rows, "name string, place int, amount int"
    ).repartition(3)
    result_df = ordering.running_totals(df, by, [desc("place")], ["amount"])
    assert result_df.columns == [*df.columns, "running_amount", "total_amount"]
    assert_same_rows(
        result_df.collect(), [(*row, totals[group]) for group, row in cumulative_rows]
    )


def test_top_ranks_rows_and_accepts_limit_above_row_count(spark):
    assert [
        tuple(row) for row in ordering.top(spark.range(9), [desc("id")], 2).collect()
    ] == [(8, 1), (7, 2)]
    ranked_df = ordering.top(spark.range(3), [desc("id")], 30)
    assert_same_rows(
        ranked_df.union(ranked_df).where("id < 2").collect(), [(1, 2), (0, 3)] * 2
    )
