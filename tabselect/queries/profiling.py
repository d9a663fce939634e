"""Data cleaning and profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabselect.flights import EXAMPLE_KEY, EXPORT_SCHEMA, FLIGHT_KEY, LABEL
from tabselect.operators import cleaning, profiling, sampling
from tabselect.operators.roles import LabelledTable
from tabselect.plans.cleaning import quarantine_invalid_lines
from tabselect.queries import sql_parts as sql
from tabselect.queries.inputs import read_examples, read_labelled_flights, read_table
from tabselect.sources.scratch import scratch_path
from tabselect.sources.tables import read_csv, write_csv


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unnamed flight columns and fill missing values, then write the result to CSV and read it back."""
    output_path = scratch_path(spark, "cleaned")
    write_csv(cleaning.clean(read_table(spark, data_dir, "flights")), output_path)
    return read_csv(spark, output_path)


CLEANED_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (_c0, _c61)
    REPLACE ({sql.each(sql.FILLED_STRING, sql.CATEGORICAL_COLUMNS)}, {sql.each("coalesce({0}, 0) AS {0}", sql.NUMERIC_COLUMNS)})
FROM flights"""


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw CSV lines against the export schema and return the invalid ones with a failure reason."""
    lines_df = read_table(spark, data_dir, "flight_csv_lines")
    _, invalid_df = quarantine_invalid_lines(
        lines_df, EXPORT_SCHEMA, scratch_path(spark, "validated")
    )
    return invalid_df.drop("line_text")


_FIRST_TYPE_MISMATCH = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {sql.try_cast(f'fields[{position}]', field.dataType.simpleString())} IS NULL"
    f" THEN '{field.name}'"
    for position, field in enumerate(EXPORT_SCHEMA, 1)
)
INVALID_LINES_SQL = f"""
WITH {sql.CSV_RECORDS},
checked AS (
    SELECT *, CAST(len(fields) AS INTEGER) AS field_count,
        CASE WHEN len(fields) <> {len(EXPORT_SCHEMA)} THEN NULL {_FIRST_TYPE_MISMATCH} END AS bad_column
    FROM records)
SELECT line_id, file_name, line_no, field_count,
    CASE WHEN field_count < {len(EXPORT_SCHEMA)} THEN 'too_few_fields'
        WHEN field_count > {len(EXPORT_SCHEMA)} THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
    bad_column
FROM checked WHERE field_count <> {len(EXPORT_SCHEMA)} OR bad_column IS NOT NULL"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight column's role, feature position and null count before cleaning."""
    return profiling.describe_columns(
        read_table(spark, data_dir, "flights"), LABEL, FLIGHT_KEY
    )


COLUMN_ROLES_SQL = f"""
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE null_rows),
roles AS (
    SELECT *, CAST(list_position({[FLIGHT_KEY, *EXPORT_SCHEMA.names]}, column_name) - 1 AS INTEGER) AS column_position,
        CASE WHEN column_name = 'row_id' THEN 'key' WHEN column_name = 'cancelled' THEN 'label'
            WHEN starts_with(column_name, '_c') THEN 'stray' WHEN column_name IN {sql.CATEGORICAL_COLUMNS} THEN 'category'
            WHEN column_name IN {sql.NUMERIC_COLUMNS} THEN 'number' ELSE 'ignored' END AS column_role
    FROM nulls)
SELECT column_name, column_position, column_role,
    CAST(list_position({sql.CATEGORICAL_COLUMNS + sql.NUMERIC_COLUMNS}, column_name) - 1 AS INTEGER) AS feature_position, null_rows
FROM roles"""


def missing_values_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature and class, before imputation masks differences between the classes."""
    return profiling.missing_by_class(
        read_labelled_flights(spark, data_dir, fill=False)
    )


MISSING_VALUES_SQL = f"""
SELECT column_name, y AS cancelled, count(*) AS class_rows, count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (non_finite) AS non_finite_rows, null_rows / class_rows AS null_share
FROM (
    SELECT {sql.FLIGHT_CLASS} AS y, unnest({sql.NUMERIC_COLUMNS + sql.CATEGORICAL_COLUMNS}) AS column_name,
        unnest([{sql.each("{0} IS NULL", sql.NUMERIC_COLUMNS + sql.CATEGORICAL_COLUMNS)}]) AS is_null,
        unnest([{sql.each("NOT isfinite({0})", sql.NUMERIC_COLUMNS)}]) AS non_finite
    FROM flights)
GROUP BY column_name, y"""


def sanitize_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test sets and replace negative, missing and non-finite values with 0."""
    train_df, test_df = (
        read_table(spark, data_dir, f"{split}_rows").select(
            lit(split).alias("side"), "*"
        )
        for split in ("train", "test")
    )
    return cleaning.sanitize(
        train_df.unionByName(test_df), set(train_df.columns) - {EXAMPLE_KEY}
    )


SANITIZED_ROWS_SQL = f"""
SELECT side, example_id, {sql.each(sql.SAFE_NUMBER, [*sql.MODEL_FEATURES, LABEL])}
FROM (SELECT 'train' AS side, * FROM train_rows UNION ALL SELECT 'test', * FROM test_rows)"""


def sanitizing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training values replaced by sanitization, per feature, class and rule."""
    raw_train = LabelledTable.of(
        read_table(spark, data_dir, "train_rows"), LABEL, EXAMPLE_KEY, fill=False
    )
    return profiling.count_sanitized_values(raw_train)


SANITIZING_CHANGES_SQL = f"""
SELECT feature, y AS cancelled, count(*) AS class_rows, count(*) FILTER (value < 0) AS negative_rows,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_rows,
    count(*) FILTER (isinf(value) AND value > 0) AS infinite_rows,
    (negative_rows + missing_rows + infinite_rows) / class_rows AS changed_share
FROM (SELECT {sql.EXAMPLE_CLASS} AS y, {sql.unpivot(sql.MODEL_FEATURES, "feature", "value")} FROM train_rows)
GROUP BY feature, y"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution, which determines the oversampling ratio and class weights."""
    return sampling.class_balance(read_table(spark, data_dir, "flights"), LABEL)


CLASS_BALANCE_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (cancelled) AS positives, total_rows - positives AS negatives,
    total_rows - count(cancelled) AS null_labels, negatives / nullif(positives, 0) AS imbalance_ratio,
    positives / nullif(total_rows, 0) AS positive_share
FROM flights"""


def label_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan numeric features for label leakage after missing values are filled with 0."""
    return profiling.scan_label_leaks(read_labelled_flights(spark, data_dir))


LABEL_LEAKS_SQL = f"""
WITH {sql.FILLED}
SELECT feature, auc, zero_precision, zero_recall
FROM ({sql.auc_by_group("number_values", "feature", "y", "value")})
JOIN (
    SELECT feature, avg(y) FILTER (value = 0) AS zero_precision,
        avg(CAST(value = 0 AS INTEGER)) FILTER (y = 1) AS zero_recall
    FROM number_values GROUP BY feature) USING (feature)"""


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the train/test overlap caused by oversampling before the split."""
    train = read_examples(spark, data_dir, "train")
    test = read_examples(spark, data_dir, "test")
    return profiling.measure_overlap(
        train.rows, test.rows, train.numbers, LABEL, EXAMPLE_KEY
    )


OVERLAP_SQL = f"""
WITH {sql.EXAMPLES}
SELECT y AS cancelled, count(*) AS n_test, count(DISTINCT example_id) AS distinct_examples,
    count(*) FILTER (example_id IN (SELECT example_id FROM train)) AS rows_same_id,
    count(seen) AS rows_same_values, rows_same_values / n_test AS seen_share
FROM test NATURAL LEFT JOIN (SELECT DISTINCT * EXCLUDE (example_id), true AS seen FROM train)
GROUP BY y"""


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to help detect constant and identifier columns."""
    return profiling.estimate_cardinality(read_labelled_flights(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per training feature, matching the resolution of tree models."""
    train = read_examples(spark, data_dir, "train")
    return profiling.quantile_cuts(train.rows, train.numbers)
