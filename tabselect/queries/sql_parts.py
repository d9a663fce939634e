"""Shared CTEs and expressions for the DuckDB versions of the queries."""

from collections.abc import Iterable

from pyspark.sql.types import NumericType, StringType

from tabselect.flights import CORRELATION_FEATURES, EXPORT_SCHEMA

_NAMED_FIELDS = EXPORT_SCHEMA.fields[1:-1]
CATEGORICAL_COLUMNS = [
    field.name for field in _NAMED_FIELDS if isinstance(field.dataType, StringType)
]
NUMERIC_COLUMNS = [
    field.name for field in _NAMED_FIELDS if isinstance(field.dataType, NumericType)
]
FEATURES = [f"{name}_index" for name in CATEGORICAL_COLUMNS] + NUMERIC_COLUMNS
MODEL_FEATURES = list(CORRELATION_FEATURES)


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot(columns: list[str], name_column: str, value_column: str) -> str:
    """Build a SELECT list that unpivots columns into rows of ``position``, name and value."""
    return f"""unnest(range({len(columns)})) AS position, unnest({columns}) AS {name_column},
        unnest([{", ".join(columns)}]) AS {value_column}"""


def code_joins(table: str) -> str:
    """Build a FROM clause that left joins ``codes`` as ``<column>_codes`` for each categorical column."""
    template = "LEFT JOIN codes {0}_codes ON {0}_codes.column_name = '{0}' AND {0}_codes.category = source.{0}"
    return f"{table} source {each(template, CATEGORICAL_COLUMNS, ' ')}"


FILLED_STRING = "coalesce({0}, 'unknown') AS {0}"
FINITE_NUMBER = "CASE WHEN isfinite({0}) THEN {0} ELSE 0 END AS {0}"
SAFE_NUMBER = "CASE WHEN isfinite({0}) AND {0} > 0 THEN {0} ELSE 0 END AS {0}"
FLIGHT_CLASS = "CAST(coalesce(cancelled, false) AS INTEGER)"
EXAMPLE_CLASS = "CASE WHEN cancelled = 1 THEN 1 ELSE 0 END"


def filled(table: str) -> str:
    """Build CTEs for imputed flights with label ``y``: ``filled``, ``category_values`` and ``number_values``."""
    return f"""
filled AS (
    SELECT row_id, {each(FILLED_STRING, CATEGORICAL_COLUMNS)}, {each(FINITE_NUMBER, NUMERIC_COLUMNS)}, {FLIGHT_CLASS} AS y FROM {table}),
category_values AS (SELECT y, {unpivot(CATEGORICAL_COLUMNS, "column_name", "category")} FROM filled),
number_values AS (SELECT y, origin, flight_month AS month, {unpivot(NUMERIC_COLUMNS, "feature", "value")} FROM filled)"""


FILLED = filled("flights")

CODES = """
codes AS (
    SELECT column_name, category, count(*) AS frequency,
        CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS code
    FROM category_values WHERE category IS NOT NULL GROUP BY column_name, category)"""

VECTORS = f"""{CODES},
vectors AS (
    SELECT row_id, [{each("{0}_codes.code", CATEGORICAL_COLUMNS)}, {", ".join(NUMERIC_COLUMNS)}] AS features, y
    FROM {code_joins("filled")}),
feature_values AS (
    SELECT y, unnest(range({len(FEATURES)})) AS position, unnest({FEATURES}) AS feature, unnest(features) AS value
    FROM vectors)"""

# Requires the feature_values CTE. Sums both classes' contingency cells per category, including empty cells.
CHI_SQUARE = """
cells AS (
    SELECT position, feature, count(*) AS n, sum(y) AS positives,
        sum(sum(y)) OVER (PARTITION BY position) / sum(count(*)) OVER (PARTITION BY position) AS share
    FROM feature_values GROUP BY position, feature, value),
statistics AS (
    SELECT position, feature, count(*) AS categories,
        sum(CASE WHEN share IN (0, 1) THEN 0 ELSE pow(positives - n * share, 2) / (n * share)
            + pow(n - positives - n * (1 - share), 2) / (n * (1 - share)) END) AS statistic,
        CASE WHEN max(share) IN (0, 1) THEN 0 ELSE count(*) - 1 END AS dof
    FROM cells GROUP BY position, feature)"""

# Upper-tail probability as a finite sum of Poisson terms. For odd degrees of freedom, add the tail for dof = 1.
P_VALUES = """
tests AS (
    SELECT *, CASE WHEN dof = 0 OR statistic = 0 THEN 1 ELSE round(
        coalesce(list_sum([exp((a - i) * ln(x) - x - lgamma(a - i + 1)) FOR i IN range(1, dof // 2 + 1)]), 0)
        + CASE WHEN dof % 2 = 0 OR x > 40 THEN 0
            ELSE 1 - list_sum([exp((i + 0.5) * ln(x) - x - lgamma(i + 1.5)) FOR i IN range(200)]) END,
        12) END AS p_value
    FROM (SELECT *, dof / 2 AS a, statistic / 2 AS x FROM statistics))"""

CORRELATION = (
    "CASE WHEN min(value) < max(value) AND min(y) < max(y) THEN corr(value, y) END"
)
FISHER_SCORE = """pow(avg(value) FILTER (y = 1) - avg(value) FILTER (y = 0), 2)
    / nullif(var_samp(value) FILTER (y = 1) + var_samp(value) FILTER (y = 0), 0)"""

_VARIABLES = [*FEATURES, "cancelled"]
MATRIX = f"""
matrix AS (
    SELECT feature_a, feature_b, {CORRELATION} AS correlation
    FROM (
        SELECT feature_a, value, unnest({_VARIABLES}) AS feature_b, unnest(variables) AS y
        FROM (
            SELECT variables, unnest({_VARIABLES}) AS feature_a, unnest(variables) AS value
            FROM (SELECT list_append(features, y) AS variables FROM vectors)))
    GROUP BY feature_a, feature_b)"""

FEATURE_SCORES = f"""
scores AS (
    SELECT position, feature, statistic, dof, p_value, correlation, fisher_score, mean_absolute_difference
    FROM tests JOIN (
        SELECT position, {CORRELATION} AS correlation,
            CASE WHEN position >= {len(CATEGORICAL_COLUMNS)} THEN {FISHER_SCORE} END AS fisher_score,
            CASE WHEN position >= {len(CATEGORICAL_COLUMNS)} THEN avg(abs(value - y)) END AS mean_absolute_difference
        FROM feature_values GROUP BY position) USING (position))"""

SELECTOR_FLAGS = """
flags AS (
    SELECT position, feature, row_number() OVER (ORDER BY p_value, position) <= 30 AS by_chi_square,
        row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, position) <= 30 AS by_correlation,
        fisher_score IS NOT NULL
            AND row_number() OVER (ORDER BY fisher_score DESC NULLS LAST, position) <= 22 AS by_fisher,
        row_number() OVER (ORDER BY mean_absolute_difference DESC NULLS LAST, position) <= 30 AS by_mad
    FROM scores)"""

FISHER_RANKING = f"""
SELECT feature, fisher_score, CAST(row_number() OVER (ORDER BY fisher_score DESC, position) AS INTEGER) AS feature_rank
FROM (SELECT position, feature, {FISHER_SCORE} AS fisher_score FROM number_values GROUP BY position, feature)
WHERE fisher_score IS NOT NULL"""

CONFUSION_COUNTS = """
    count(*) FILTER (cancelled = 1 AND prediction = 1) AS tp,
    count(*) FILTER (cancelled = 0 AND prediction = 1) AS fp,
    count(*) FILTER (cancelled = 1 AND prediction = 0) AS fn,
    count(*) FILTER (cancelled = 0 AND prediction = 0) AS tn"""
METRICS = """(tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""
VALID_PREDICTION = "cancelled IN (0, 1) AND prediction IN (0, 1)"


def auc_by_group(table: str, group_by: str, label: str, score: str) -> str:
    """Build a query for ``positives``, ``negatives`` and ``auc`` per group, using the rank sum of the positives."""
    return f"""
    SELECT {group_by}, count(*) FILTER ({label} = 1) AS positives, count(*) FILTER ({label} = 0) AS negatives,
        (sum(mid_rank) FILTER ({label} = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank FROM {table}
        WINDOW scores AS (PARTITION BY {group_by} ORDER BY {score}))
    GROUP BY {group_by}"""


EXAMPLES = f"""
train AS (SELECT example_id, {each(SAFE_NUMBER, MODEL_FEATURES)}, {EXAMPLE_CLASS} AS y FROM train_rows),
test AS (SELECT example_id, {each(SAFE_NUMBER, MODEL_FEATURES)}, {EXAMPLE_CLASS} AS y FROM test_rows)"""


def naive_bayes(features: list[str]) -> str:
    """Build CTEs that fit naive Bayes on ``train``. ``bayes`` has ``log_prior`` and ``log_weights`` per class ``y``."""
    return f"""
sums AS (
    SELECT y, count(example_id) AS n, [{each("CAST(coalesce(sum({0}), 0) AS DOUBLE)", features)}] AS totals
    FROM (VALUES (0), (1)) classes(y) LEFT JOIN train USING (y) GROUP BY y),
bayes AS (
    SELECT y, ln((n + 1) / (sum(n) OVER () + 2)) AS log_prior,
        [ln((total + 1) / (list_sum(totals) + {len(features)})) FOR total IN totals] AS log_weights
    FROM sums)"""


def log_odds(features: list[str]) -> str:
    """Build an expression for a row's log-odds under the model in the ``bayes`` CTE."""
    class_score_exprs = (
        f"(SELECT log_prior FROM bayes WHERE y = {y})"
        f" + list_dot_product([{', '.join(features)}], (SELECT log_weights FROM bayes WHERE y = {y}))"
        for y in (1, 0)
    )
    return "({}) - ({})".format(*class_score_exprs)


def uniform_hash(salt: str, key: str) -> str:
    """Build an expression that hashes the salted key to a deterministic uniform value in [0, 1)."""
    return (
        f"CAST('0x' || substr(md5('{salt}:42:' || {key}), 1, 8) AS BIGINT) / 4294967296"
    )


# Parse non-empty data lines into unquoted ``fields``. Empty fields become null.
CSV_RECORDS = """
records AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM flight_csv_lines WHERE line_no <> 1 AND line_text <> '')"""

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i)true|false",
}


def try_cast(expr: str, data_type: str) -> str:
    """Build a cast from a string expression to ``data_type`` that yields null for invalid values."""
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN TRY_CAST({expr} AS {data_type}) END"
