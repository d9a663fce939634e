"""Drop unnamed columns and replace missing or invalid values. Each operator is a single projection with no shuffle.

Column names, order and types are preserved. If ``columns`` is omitted, all columns of an applicable type
are transformed; columns of other types pass through unchanged.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
)

from tabselect.functions.columns import literal, quoted, require_columns

UNKNOWN = "unknown"
UNNAMED_PREFIX = "_c"

Types = type[DataType] | tuple[type[DataType], ...]
Columns = Collection[str] | None

# Column types treated as numeric. "narrow" excludes 64-bit integers, which are often identifiers.
NUMBER_TYPES = {"all": NumericType, "narrow": (IntegerType, DoubleType)}

FLOAT_TYPES = (FloatType, DoubleType)
_EXACT_NUMERIC_TYPES = (IntegralType, DecimalType)
_INFINITY = "double('Infinity')"


def is_finite(expr: str) -> str:
    """Build a SQL predicate that checks a float is finite. NaN also fails, since Spark orders it above infinity."""
    return f"abs({expr}) < {_INFINITY}"


def _transform_columns(
    df: DataFrame,
    types: Types,
    build_expr: Callable[[str], str],
    columns: Columns = None,
) -> DataFrame:
    require_columns(df, columns or ())
    expressions = []
    for field in df.schema:
        name = quoted(field.name)
        is_selected = isinstance(field.dataType, types) and (
            columns is None or field.name in columns
        )
        expressions.append(
            f"cast({build_expr(name)} AS {field.dataType.simpleString()}) AS {name}"
            if is_selected
            else name
        )
    return df.selectExpr(*expressions)


def drop_unnamed(df: DataFrame, prefix: str = UNNAMED_PREFIX) -> DataFrame:
    """Drop columns generated from blank CSV headers. Any other column starting with ``prefix`` is also dropped."""
    return df.selectExpr(
        *(quoted(name) for name in df.columns if not name.startswith(prefix))
    )


def fill_strings(
    df: DataFrame, value: str = UNKNOWN, columns: Columns = None
) -> DataFrame:
    """Fill nulls in string columns. Empty strings are left unchanged."""
    return _transform_columns(
        df, StringType, lambda name: f"coalesce({name}, {literal(value)})", columns
    )


def fill_numbers(
    df: DataFrame, value: float = 0, types: Types = NumericType, columns: Columns = None
) -> DataFrame:
    """Fill nulls in numeric columns. NaN and infinities are left unchanged."""
    return _transform_columns(
        df, types, lambda name: f"coalesce({name}, {literal(value)})", columns
    )


def clean(df: DataFrame, types: Types = NumericType) -> DataFrame:
    """Drop unnamed columns, then fill null strings with ``unknown`` and null numbers of the given ``types`` with 0."""
    return fill_numbers(fill_strings(drop_unnamed(df)), types=types)


def clamp_negative(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace negative numbers, including negative infinity, with 0."""
    return _transform_columns(
        df, NumericType, lambda name: f"if({name} < 0, 0, {name})", columns
    )


def fill_invalid(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace null and NaN with 0."""
    return _transform_columns(
        fill_numbers(df, columns=columns),
        FLOAT_TYPES,
        lambda name: f"nanvl({name}, 0)",
        columns,
    )


def fill_infinite(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace positive and negative infinity with 0."""
    return _transform_columns(
        df,
        FLOAT_TYPES,
        lambda name: f"if(abs({name}) = {_INFINITY}, 0, {name})",
        columns,
    )


def fill_non_finite(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace null, NaN and infinities with 0. Combines ``fill_invalid`` and ``fill_infinite`` in one comparison."""
    filled_df = fill_numbers(df, types=_EXACT_NUMERIC_TYPES, columns=columns)
    return _transform_columns(
        filled_df,
        FLOAT_TYPES,
        lambda name: f"if({is_finite(name)}, {name}, 0)",
        columns,
    )


def sanitize(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace null, NaN, infinite and negative numbers with 0, so that every classifier accepts the rows."""
    clamped_df = _transform_columns(
        df, _EXACT_NUMERIC_TYPES, lambda name: f"greatest({name}, 0)", columns
    )
    return _transform_columns(
        clamped_df,
        FLOAT_TYPES,
        lambda name: f"if({name} < {_INFINITY}, greatest(0, {name}), 0)",
        columns,
    )


def encode_label(df: DataFrame, label: str) -> DataFrame:
    """Encode the label as an integer: 1 for true or 1, and 0 for anything else, including null."""
    data_type = df.schema[label].dataType
    if not isinstance(data_type, (BooleanType, NumericType)):
        raise TypeError(
            f"the label {label} must be boolean or numeric, not {data_type.simpleString()}"
        )
    is_positive = (
        quoted(label) if isinstance(data_type, BooleanType) else f"{quoted(label)} = 1"
    )
    return df.withColumn(label, F.expr(f"if({is_positive}, 1, 0)"))
