"""Escaped identifiers and literals for expressions that span many columns.

Expressions repeated for every column of a wide table are built as SQL strings. This takes one JVM call
per table, whereas building the same expressions with ``Column`` methods takes several per column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, posexplode, when


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quoted(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing."""
    missing = set(names) - set(df.columns)
    if missing:
        raise ValueError(f"no such columns: {', '.join(sorted(missing))}")


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any name conflicts with an existing column, ignoring case."""
    conflicts = set(map(str.lower, names)) & set(map(str.lower, df.columns))
    if conflicts:
        raise ValueError(
            f"rename these columns, since the result needs their names: {', '.join(sorted(conflicts))}"
        )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def literal(value: str | float) -> str:
    """Format a string or finite number as an SQL literal. Floats keep full precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def array_of(names: Iterable[str], element_type: str = "double") -> Column:
    """Combine the named columns, in order, into an array of the given element type."""
    elements = ", ".join(f"cast({quoted(name)} AS {element_type})" for name in names)
    return expr(f"cast(array({elements}) AS array<{element_type}>)")


def posexplode_columns(names: Iterable[str], value_type: str = "double") -> Column:
    """Unpivot the named columns into one row each, with a zero-based ``position`` and a ``value``.

    Grouping by position then handles any number of columns with one small aggregate, in a single scan.
    """
    return posexplode(array_of(names, value_type)).alias("position", "value")


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the name at the zero-based index stored in ``position_col``."""
    return expr(
        f"cast(array({', '.join(map(literal, names))})[{quoted(position_col)}] AS string)"
    )


def linear_combination(
    names: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Return the weighted sum of the named columns plus the intercept."""
    terms = [literal(float(intercept))]
    terms += [
        f"{quoted(name)} * {literal(float(weight))}"
        for name, weight in zip(names, weights, strict=True)
    ]
    # Pairwise summation keeps the expression tree shallow enough to analyse with thousands of columns.
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return expr(terms[0])


def round_significant(value: Column, digits: int = 12) -> Column:
    """Round to ``digits`` significant digits so that floating-point summation order cannot break a true tie."""
    return when(
        value.isNotNull(), format_string(f"%.{digits - 1}e", value).cast("double")
    )
