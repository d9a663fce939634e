"""Tests for model monitoring: calibration, drift and backtests."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit
from tabselect.operators.calibration import fit_isotonic_steps, with_probability
from tabselect.operators.drift import population_stability
from tabselect.operators.roles import LabelledTable
from tabselect.queries.evaluation import calibrate_scores
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, connect, values


def reference_isotonic_steps(scored_rows: list[tuple]) -> list[tuple]:
    """Compute isotonic regression steps per group from ``(*keys, score, label)`` rows.

    Each step is the longest prefix of the remaining sorted scores that has the lowest mean label.
    """
    groups = defaultdict(Counter)
    for *keys, score, label in scored_rows:
        groups[tuple(keys)][score, label] += 1
    steps = []
    for keys, counts in groups.items():
        scores = sorted({score for score, _ in counts})
        step_no = 0
        while scores:
            prefixes, num_rows, num_positives = [], 0, 0
            for length, score in enumerate(scores, 1):
                num_rows = num_rows + counts[score, 0] + counts[score, 1]
                num_positives = num_positives + counts[score, 1]
                prefixes.append(
                    (
                        Fraction(num_positives, num_rows),
                        -length,
                        num_rows,
                        num_positives,
                    )
                )
            mean, length, num_rows, num_positives = min(prefixes)
            step_no += 1
            steps.append(
                (
                    *keys,
                    step_no,
                    scores[0],
                    scores[-length - 1],
                    num_rows,
                    num_positives,
                    float(mean),
                )
            )
            scores = scores[-length:]
    return steps


def test_new_scores_use_probability_of_nearest_lower_step(spark):
    steps = fit_isotonic_steps(
        create_small_table(spark, [(1, 0), (2, 1), (3, 0), (4, 1)], "score int, y int"),
        "y",
    )
    new_scores_df = create_small_table(
        spark, zip([0.0, 1.5, 3.5, 9.0, math.nan, None]), "score double"
    )
    assert values(with_probability(new_scores_df, steps), "probability") == [
        0,
        0,
        0.5,
        1,
        None,
        None,
    ]
    assert (
        fit_isotonic_steps(new_scores_df.withColumn("y", lit(2)), "y").collect() == []
    )


def test_logged_run_calibration_matches_reference(spark, data_dir):
    query = (
        "SELECT feature_set, classifier, run_no, score, cancelled FROM prediction_log"
    )
    rows = (
        connect(data_dir("sf0.01"))
        .sql(f"{query} WHERE cancelled IN (0, 1) AND NOT isnan(score)")
        .fetchall()
    )
    assert_same_rows(
        calibrate_scores(spark, data_dir("sf0.01")).collect(),
        reference_isotonic_steps(rows),
    )


def test_population_stability_matches_manual_calculation(spark):
    def make_table(rows):
        return LabelledTable.of(
            create_small_table(
                spark, [(*row, 0) for row in rows], "name string, x double, y int"
            ),
            "y",
        )

    def compute_psi(*buckets):
        totals = [sum(counts) + len(buckets) / 2 for counts in zip(*buckets)]
        proportions = [
            ((baseline + 0.5) / totals[0], (current + 0.5) / totals[1])
            for baseline, current in buckets
        ]
        return len(buckets), sum((q - p) * math.log(q / p) for p, q in proportions)

    baseline = make_table([("a", 0.0), ("a", None), ("a", 1.0), (None, 2.0)])
    current = make_table([("a", -1.0), ("b", 0.5), ("c", 3.0)])
    expected = [
        ("name", *compute_psi((3, 1), (1, 0), (0, 2))),
        ("x", *compute_psi((2, 1), (1, 1), (1, 0), (0, 1))),
    ]
    assert_same_rows(population_stability(baseline, current).collect(), expected)
    assert_same_rows(
        population_stability(make_table([]), current).collect(),
        [("name", 1, None), ("x", 1, None)],
    )
