"""Tests for holdout trials, which share scans but each fit only on their own training rows."""

import pytest

from tabselect.operators import training
from tabselect.operators.encoding import Codebook
from tabselect.operators.roles import LabelledTable
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def table(spark):
    """Return three months of labelled rows, with a different most frequent carrier in each month."""
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id",
        "date_add(DATE '2020-01-01', int(id / 10)) AS day",
        "string(if(id % 2 = 0, id div 300, id % 7)) AS carrier",
        "double(id % 11) AS wind",
        "double(id % 13) AS fog",
        "id % 11 + pmod(hash(id), 9) > 11 AS y",
    )
    return LabelledTable.of(df, "y", "id")


@pytest.fixture
def from_counts(monkeypatch):
    """Record whether each Codebook.fit call uses precomputed counts and, if so, assert it matches a full scan."""
    original_fit, used_counts = Codebook.fit, []

    def fit_and_verify(df, columns, counted=None):
        used_counts.append(counted is not None)
        scanned_codebook = original_fit(df, columns)
        if counted is not None:
            assert_same_rows(
                original_fit(df, columns, counted).table.collect(),
                scanned_codebook.table.collect(),
            )
        return scanned_codebook

    monkeypatch.setattr(Codebook, "fit", fit_and_verify)
    return used_counts


@pytest.mark.parametrize(
    "most_rows", [1000, 400], ids=["in place", "too few partitions"]
)
def test_single_large_linear_fit_skips_checkpoint_and_produces_same_model(
    table, monkeypatch, most_rows
):
    train_df = training.prepare_model_input(table.rows, "y", "id")
    expected = training.train(train_df, "logistic")
    monkeypatch.delattr(training, "checkpoint")
    monkeypatch.setattr(training, "_FEWEST_ROWS_PER_LINEAR_TASK", 300)
    monkeypatch.setattr(training, "_MOST_ROWS_PER_LINEAR_TASK", most_rows)
    model = training.train(train_df, "logistic")
    assert [*model.weights, model.intercept] == pytest.approx(
        [*expected.weights, expected.intercept], abs=1e-4
    )
