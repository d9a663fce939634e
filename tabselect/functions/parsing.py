"""SQL expression builders for strictly parsing CSV strings into typed values.

Spark's casts and CSV reader are lenient: they trim whitespace and read ``1d`` as a number, ``y`` as true and
``2020-1`` as a date. In a raw export such values indicate corruption, so a field must match the exact format
of its type before it is cast.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
)

from tabselect.functions.columns import literal

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BOOLEAN = r"(?i:true|false)"
_TYPE_PATTERNS = {
    IntegralType: _INTEGER,
    FractionalType: _DECIMAL,
    DateType: _DATE,
    BooleanType: _BOOLEAN,
}

# Candidate types for schema inference, narrowest first. Each numeric type widens the ones before it.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean", "string")


def _matches_pattern(expr: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"{expr} RLIKE {anchored_pattern}"


def parse(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a string expression to ``data_type``, or yields null if the value is invalid."""
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return f"if({_matches_pattern(expr, pattern)}, {cast_expr}, NULL)"
    return cast_expr


def narrowest_type(expr: str) -> str:
    """Build SQL for the index in ``INFERRED_TYPES`` of the narrowest type that fits a string expression."""
    type_index = INFERRED_TYPES.index
    return f"""CASE
        WHEN {_matches_pattern(expr, _INTEGER)} THEN CASE
            WHEN try_cast({expr} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {type_index("int")}
            WHEN try_cast({expr} AS bigint) IS NOT NULL THEN {type_index("bigint")}
            ELSE {type_index("double")} END
        WHEN {_matches_pattern(expr, _DECIMAL)} THEN {type_index("double")}
        WHEN {parse(expr, DateType())} IS NOT NULL THEN {type_index("date")}
        WHEN {_matches_pattern(expr, _BOOLEAN)} THEN {type_index("boolean")}
        ELSE {type_index("string")} END"""


def common_type(min_index: int, max_index: int) -> str:
    """Return a column's common type, given the minimum and maximum ``narrowest_type`` index of its values."""
    if min_index == max_index or max_index <= INFERRED_TYPES.index("double"):
        return INFERRED_TYPES[max_index]
    return "string"


def field_count(line: str) -> str:
    """Build SQL that counts the fields in a CSV line: the number of commas outside double quotes, plus one."""
    return f"""size(split(regexp_replace({line}, '"[^"]*+"?', ''), ','))"""
