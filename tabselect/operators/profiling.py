"""Feature profiling: missing values, cardinality, quantiles and label leakage."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tabselect.functions.columns import (
    column,
    posexplode_columns,
    literal,
    name_at,
    quoted,
)
from tabselect.functions.execution import coalesce_for_summaries
from tabselect.operators.cleaning import (
    FLOAT_TYPES,
    clamp_negative,
    fill_infinite,
    fill_invalid,
    is_finite,
)
from tabselect.operators.evaluation import area_under_steps, roc_steps
from tabselect.operators.roles import LabelledTable, column_roles

# MLlib's chi-square test rejects features with more distinct values than this.
CARDINALITY_LIMIT = 10_000

_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def describe_columns(
    df: DataFrame, label: str, key: str | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Return one row per column with its role, feature vector position (if any) and ``null_rows`` count."""
    indices = {
        name: i
        for i, name in enumerate(
            LabelledTable.of(df, label, key, exclude, fill=False).sources
        )
    }
    struct_exprs = (
        f"""struct({literal(name)} AS column_name, {position} AS column_position, {literal(role)} AS column_role,
            int({indices.get(name, "NULL")}) AS feature_position, count(*) - count({quoted(name)}) AS null_rows)"""
        for position, (name, role) in enumerate(
            column_roles(df, label, key, exclude).items()
        )
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_rows`` for every column in a single scan."""
    map_entries = ", ".join(
        f"{literal(name)}, count(*) - count({quoted(name)})" for name in df.columns
    )
    return df.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (column_name, null_rows)"
    )


def missing_by_class(table: LabelledTable) -> DataFrame:
    """Count null and non-finite values per feature column and class. Expects a table built with ``fill=False``."""
    schema = table.rows.schema
    struct_exprs = []
    for name in table.sources:
        col_ref = quoted(name)
        non_finite = (
            f"count_if(NOT {is_finite(col_ref)})"
            if isinstance(schema[name].dataType, FLOAT_TYPES)
            else "0L"
        )
        nulls = f"count(*) - count({col_ref})"
        struct_exprs.append(
            f"struct({literal(name)} AS name, {nulls} AS nulls, {non_finite} AS non_finite)"
        )
    class_counts = table.rows.groupBy(column(table.label)).agg(
        count("*").alias("class_rows"),
        expr(f"array({', '.join(struct_exprs)}) AS columns"),
    )
    return class_counts.selectExpr("*", "inline(columns)").selectExpr(
        "name AS column_name",
        quoted(table.label),
        "class_rows",
        "nulls AS null_rows",
        "non_finite AS non_finite_rows",
        "nulls / class_rows AS null_share",
    )


def count_sanitized_values(table: LabelledTable) -> DataFrame:
    """Count the values each sanitization rule replaces with 0, per numeric feature and class of an unimputed table.

    Rules are applied in order: ``negative_rows``, ``missing_rows`` (null or NaN), then ``infinite_rows``.
    A high ``changed_share`` indicates information loss, e.g. for a delay column where negative values mean early.
    """
    rules = {
        "negative_rows": clamp_negative,
        "missing_rows": fill_invalid,
        "infinite_rows": fill_infinite,
    }
    long_df = table.rows.select(
        column(table.label).alias("class"), posexplode_columns(table.numbers)
    )
    for name, rule in rules.items():
        long_df = rule(long_df.withColumn("before", col("value")), ["value"])
        long_df = long_df.withColumn(name, expr("value IS DISTINCT FROM before"))
    counts = long_df.groupBy("position", "class").agg(
        count("*").alias("class_rows"), *(count_if(name).alias(name) for name in rules)
    )
    return counts.select(
        name_at(table.numbers).alias("feature"),
        col("class").alias(table.label),
        "class_rows",
        *rules,
        expr(f"({' + '.join(rules)}) / class_rows AS changed_share"),
    )


def estimate_cardinality(
    table: LabelledTable, limit: int = CARDINALITY_LIMIT
) -> DataFrame:
    """Estimate ``distinct_values`` per feature and flag high-cardinality columns, such as IDs, as ``over_limit``.

    Uses a theta sketch, which retains the smallest hashes. It is exact up to 16,384 values, has a 0.8% standard
    error above that, and is unaffected by row order or duplicates.
    """
    hash_exprs = ", ".join(f"xxhash64({quoted(name)})" for name in table.sources)
    return (
        coalesce_for_summaries(table.rows)
        .selectExpr(f"posexplode(array({hash_exprs})) AS (position, hash)")
        .groupBy("position")
        .agg(
            theta_sketch_estimate(theta_sketch_agg("hash", _SKETCH_BITS)).alias(
                "distinct_values"
            )
        )
        .select(
            name_at(table.sources).alias("column_name"),
            expr(
                f"if(position < {len(table.categories)}, 'category', 'number') AS column_role"
            ),
            "distinct_values",
            (col("distinct_values") > limit).alias("over_limit"),
        )
    )


def quantile_cuts(df: DataFrame, features: Sequence[str], bins: int = 32) -> DataFrame:
    """Compute equal-frequency bin boundaries for each numeric feature, with a rank error of at most 0.1%."""
    probabilities = [i / bins for i in range(1, bins)]
    return (
        coalesce_for_summaries(df)
        .select(posexplode_columns(features))
        .groupBy("position")
        .agg(
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias("cuts")
        )
        .select(
            name_at(features).alias("feature"),
            posexplode("cuts").alias("cut_no", "cut_value"),
        )
        .withColumn("cut_no", col("cut_no") + 1)
    )


def scan_label_leaks(table: LabelledTable) -> DataFrame:
    """Check for label leakage by scoring each imputed numeric feature as a univariate predictor.

    ``auc`` uses the feature value as the score, so an AUC near 0 is as predictive as one near 1. ``zero_precision``
    and ``zero_recall`` evaluate the rule "0 means positive", which detects leakage from zero imputation when only
    positive rows have missing values.
    """
    long_df = table.rows.select(
        column(table.label).alias("class"), posexplode_columns(table.numbers)
    )
    zero_positives = "sum(if(threshold = 0, positives, 0))"
    return (
        roc_steps(long_df, "class", "value", ["position"])
        .groupBy("position")
        .agg(
            area_under_steps(),
            expr(
                f"try_divide({zero_positives}, sum(if(threshold = 0, positives + negatives, 0))) AS zero_precision"
            ),
            expr(f"try_divide({zero_positives}, sum(positives)) AS zero_recall"),
        )
        .select(
            name_at(table.numbers).alias("feature"),
            "auc",
            "zero_precision",
            "zero_recall",
        )
    )


def measure_overlap(
    train: DataFrame, test: DataFrame, features: Sequence[str], label: str, key: str
) -> DataFrame:
    """Count the test rows per class that also appear in the training set, matched by key and by values.

    Aggregates the union of both sets instead of joining them, so duplicate rows cannot cause join fan-out.
    """
    cols = list(map(quoted, (key, label, *features)))
    combined_df = train.selectExpr(*cols, "false AS _tested").union(
        test.selectExpr(*cols, "true AS _tested")
    )
    in_train = expr("bool_or(NOT _tested) AS _trained")
    test_count_exprs = ", ".join(
        f"count_if(_tested AND {quoted(label)} = {value})" for value in (0, 1)
    )
    key_overlap = (
        combined_df.groupBy(column(key))
        .agg(in_train, expr(f"array({test_count_exprs}) AS _classes"))
        .selectExpr("_trained", f"posexplode(_classes) AS ({quoted(label)}, _rows)")
        .where("_rows > 0")
        .groupBy(column(label))
        .agg(
            F.sum("_rows").alias("n_test"),
            count("*").alias("distinct_examples"),
            expr("sum(if(_trained, _rows, 0)) AS rows_same_id"),
        )
    )
    value_overlap = (
        combined_df.groupBy(*cols[1:])
        .agg(in_train, count_if("_tested").alias("_rows"))
        .groupBy(column(label))
        .agg(expr("sum(if(_trained, _rows, 0)) AS rows_same_values"))
    )
    return key_overlap.join(value_overlap, label).withColumn(
        "seen_share", col("rows_same_values") / col("n_test")
    )
