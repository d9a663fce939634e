"""Binary classification metrics, computed for a whole DataFrame or for each ``by`` group.

Class 1 is the positive class. Rows are included only if the label is 0 or 1, the prediction (where used)
is 0 or 1, and the score (where used) is neither null nor NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    explode,
    expr,
    isnan,
    max_by,
    row_number,
    struct,
    when,
)

from tabselect.functions.columns import column, literal, quoted
from tabselect.functions.execution import coalesce_for_summaries
from tabselect.operators.ordering import running_totals

OUTCOMES = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1_score")
AUC_DECIMALS = 9


def _is_binary(name: str) -> Column:
    return column(name).isin(0, 1)


def _has_score(name: str) -> Column:
    return column(name).isNotNull() & ~isnan(column(name))


def filter_scored_rows(df: DataFrame, label: str, score: str = "score") -> DataFrame:
    """Keep rows with a binary label and a score that is neither null nor NaN."""
    return df.where(_is_binary(label) & _has_score(score))


def _outcome_counts(label: str, prediction: str) -> list[Column]:
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(
            f"count_if({quoted(label)} = {actual} AND {quoted(prediction)} = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in outcomes.items()
    ]


def confusion_matrix(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix as ``tp``, ``fp``, ``fn`` and ``tn``. Supports streaming DataFrames."""
    valid_df = df.where(_is_binary(label) & _is_binary(prediction))
    return valid_df.groupBy(*map(column, by)).agg(*_outcome_counts(label, prediction))


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``accuracy`` and class 1's ``precision``, ``recall`` and ``f1_score``. A zero denominator gives 0."""
    ratios = {
        "accuracy": ("tp + tn", "tp + fp + fn + tn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    }
    return confusion_df.withColumns(
        {
            name: expr(f"coalesce(try_divide({num}, {denom}), 0D)")
            for name, (num, denom) in ratios.items()
        }
    )


def metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and the metrics derived from it."""
    return with_metrics(confusion_matrix(df, label, prediction, by))


def roc_steps(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    *extra_aggs: Column,
    copies: str | None = None,
) -> DataFrame:
    """Aggregate ``positives``, ``negatives`` and ``extra_aggs`` per group and distinct score (``threshold``).

    Also adds running totals of both counts in descending score order. Aggregating by score first reduces
    the shuffle size when many scores are tied. ``copies`` names an optional frequency weight column.
    """

    def count_class(label_value: int) -> Column:
        in_class = column(label) == label_value
        return (
            F.sum(when(in_class, column(copies)).otherwise(0))
            if copies
            else count_if(in_class)
        )

    class_counts = (
        count_class(1).alias("positives"),
        count_class(0).alias("negatives"),
    )
    counts_df = (
        filter_scored_rows(df, label, score)
        .groupBy(*map(column, by), column(score).cast("double").alias("threshold"))
        .agg(*class_counts, *extra_aggs)
    )
    return _cumulative_counts_desc(counts_df, by)


def _cumulative_counts_desc(
    counts_df: DataFrame, by: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    return running_totals(
        counts_df, by, [desc("threshold")], ["positives", "negatives"], largest_group
    )


def area_under_steps() -> Column:
    """Return the aggregate expression that computes ``auc`` from ``roc_steps``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher. Ties count as half.
    """
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str = "score",
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc``, which is null if a class is absent.

    ``copies`` names an optional frequency weight column.
    """
    steps_df = roc_steps(df, label, score, by, copies=copies)
    class_counts = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return steps_df.groupBy(*map(column, by)).agg(*class_counts, area_under_steps())


def binned_roc_auc(
    df: DataFrame,
    label: str,
    score: str = "score",
    by: Sequence[str] = (),
    bins: int = 1000,
) -> DataFrame:
    """Approximate ``roc_auc`` with at most ``bins`` thresholds, in one scan that shuffles only quantile sketches.

    Each class is summarized by ``bins / 2`` evenly spaced quantiles of its scores. Quantiles adapt to the
    distribution, so the result is within 4 / ``bins`` of the exact AUC regardless of score scale or skew.
    """
    num_quantiles = max(bins // 2, 1)
    probabilities = ", ".join(
        literal((i + 0.5) / num_quantiles) for i in range(num_quantiles)
    )
    quantiles_expr = f"percentile_approx(double({quoted(score)}), array({probabilities}), {2 * bins}) AS quantiles"
    quantiles_df = (
        coalesce_for_summaries(filter_scored_rows(df, label, score))
        .groupBy(*map(column, by), (column(label) == 1).alias("positive"))
        .agg(count("*").alias("class_rows"), expr(quantiles_expr))
    )
    counts_df = (
        quantiles_df.withColumn("threshold", explode("quantiles"))
        .groupBy(*map(column, by), "threshold")
        .agg(
            expr("count_if(positive) AS positives"),
            expr("count_if(NOT positive) AS negatives"),
            expr("max(if(positive, class_rows, 0)) AS positive_rows"),
            expr("max(if(positive, 0, class_rows)) AS negative_rows"),
        )
    )
    class_counts = (
        F.max("positive_rows").alias("positives"),
        F.max("negative_rows").alias("negatives"),
    )
    return (
        _cumulative_counts_desc(counts_df, by, 2 * num_quantiles)
        .groupBy(*map(column, by))
        .agg(*class_counts, area_under_steps())
    )


def outcomes_by_threshold(
    df: DataFrame, label: str, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix at each distinct score, predicting 1 at or above that ``threshold``."""
    return roc_steps(df, label, score, by).selectExpr(
        *map(quoted, by),
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_positives - running_positives AS fn",
        "total_negatives - running_negatives AS tn",
    )


def roc_curve(
    df: DataFrame, label: str, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return every point on the ROC curve. A rate is null if its class is absent."""
    return outcomes_by_threshold(df, label, score, by).selectExpr(
        *map(quoted, by),
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS true_positive_rate",
        "try_divide(fp, fp + tn) AS false_positive_rate",
    )


def best_f1_threshold(
    df: DataFrame, label: str, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return the threshold that maximizes F1, along with its confusion matrix.

    Ties resolve to the highest threshold. Groups with no positive rows are omitted.
    """
    candidates_df = with_metrics(
        outcomes_by_threshold(df, label, score, by).where("tp > 0")
    )
    best_df = candidates_df.groupBy(*map(column, by)).agg(
        F.max(struct("f1_score", "threshold", *OUTCOMES)).alias("best")
    )
    fields = (f"best.{name}" for name in ("threshold", "f1_score", *OUTCOMES))
    return best_df.where("best IS NOT NULL").select(*map(column, by), *fields)


def evaluate(
    df: DataFrame,
    label: str,
    score: str = "score",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``auc``, metrics and confusion matrix in a single pass over the scored rows."""
    steps_df = roc_steps(
        df.where(_is_binary(prediction)),
        label,
        score,
        by,
        *_outcome_counts(label, prediction),
    )
    outcome_sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in OUTCOMES)
    totals_df = steps_df.groupBy(*map(column, by)).agg(
        area_under_steps(), *outcome_sums
    )
    return with_metrics(totals_df).select(*map(column, by), "auc", *METRICS, *OUTCOMES)


def rank_latest_runs(
    results_df: DataFrame, within: str, model: str, run: str
) -> DataFrame:
    """Rank each model's latest run by AUC in each ``within`` group, given results from ``evaluate``.

    ``baseline_accuracy`` is the accuracy of always predicting 0, which is hard to beat when positives are rare.
    """
    run_metrics = struct(column(run), "auc", "accuracy", *OUTCOMES)
    latest_df = results_df.groupBy(column(within), column(model)).agg(
        max_by(run_metrics, column(run)).alias("latest")
    )
    rank_window = Window.partitionBy(column(within)).orderBy(
        F.round("auc", AUC_DECIMALS).desc(), column(model)
    )
    return latest_df.select(column(within), column(model), "latest.*").select(
        *map(column, (within, model, run)),
        "auc",
        "accuracy",
        expr("(fp + tn) / (tp + fp + fn + tn) AS baseline_accuracy"),
        expr("tp > fp AS beats_baseline"),
        row_number().over(rank_window).alias("model_rank"),
    )
