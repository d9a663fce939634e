"""Identify feature columns. Roles are inferred from column names and types, never from values."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

from tabselect.functions.columns import (
    column,
    quoted,
    require_columns,
    require_columns_absent,
)
from tabselect.operators.cleaning import (
    UNNAMED_PREFIX,
    Types,
    encode_label,
    fill_non_finite,
    fill_strings,
)


def code_name(category: str) -> str:
    """Return the name of the index-encoded feature for a string column."""
    return f"{category}_index"


def column_roles(
    df: DataFrame,
    label: str,
    key: str | None = None,
    exclude: Collection[str] = (),
    types: Types = NumericType,
) -> dict[str, str]:
    """Map each column to its role, in schema order.

    The roles are ``key``, ``label``, ``stray`` (an unnamed column), ``category``, ``number`` and ``ignored``.
    """
    require_columns(df, {label, key, *exclude} - {None})

    def infer_role(field: StructField) -> str:
        if field.name in (key, label):
            return "key" if field.name == key else "label"
        if field.name.startswith(UNNAMED_PREFIX):
            return "stray"
        if field.name in exclude:
            return "ignored"
        if isinstance(field.dataType, StringType):
            return "category"
        return "number" if isinstance(field.dataType, types) else "ignored"

    return {field.name: infer_role(field) for field in df.schema}


@dataclass(frozen=True)
class LabelledTable:
    """A DataFrame with a 0/1 label, plus the names of its categorical and numeric feature columns.

    ``key`` is the optional record ID column. Rows with the same key are duplicates of one record.
    """

    rows: DataFrame
    label: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    key: str | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        key: str | None = None,
        exclude: Collection[str] = (),
        fill: bool = True,
        types: Types = NumericType,
    ) -> LabelledTable:
        """Encode the label and infer the feature columns of a raw or cleaned DataFrame, batch or streaming.

        If ``fill`` is set, impute null categories with ``unknown`` and null or non-finite numbers with 0, since a
        single NaN would propagate to every statistic of its column. Only columns matching ``types`` count as numeric.
        """
        roles = column_roles(df, label, key, exclude, types)
        categorical_cols = tuple(
            name for name, role in roles.items() if role == "category"
        )
        numeric_cols = tuple(name for name, role in roles.items() if role == "number")
        require_columns_absent(df, map(code_name, categorical_cols))
        labelled_df = encode_label(df, label)
        if fill:
            labelled_df = fill_non_finite(
                fill_strings(labelled_df, columns=categorical_cols), numeric_cols
            )
        return cls(labelled_df, label, categorical_cols, numeric_cols, key)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def sources(self) -> tuple[str, ...]:
        """The source column of each feature, in feature order."""
        return (*self.categories, *self.numbers)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names: encoded categorical features, then numeric features, each in schema order."""
        return (*map(code_name, self.categories), *self.numbers)

    @property
    def keys(self) -> tuple[str, ...]:
        """The key column name as a tuple, empty if there is no key."""
        return (self.key,) if self.key else ()

    def only(self, features: Collection[str]) -> LabelledTable:
        """Project the table to its key, the source columns of ``features`` and its label."""
        unknown_features = set(features) - set(self.features)
        if unknown_features:
            raise ValueError(f"no such features: {', '.join(sorted(unknown_features))}")
        categorical_cols = tuple(
            name for name in self.categories if code_name(name) in features
        )
        numeric_cols = tuple(name for name in self.numbers if name in features)
        projected_df = project_features(
            self.rows, (*self.keys, *categorical_cols, *numeric_cols), self.label
        )
        return replace(
            self, rows=projected_df, categories=categorical_cols, numbers=numeric_cols
        )

    def categorical(self) -> LabelledTable:
        """Restrict the table's features to the categorical ones."""
        return self.only(self.features[: len(self.categories)])

    def where(self, condition: Column) -> LabelledTable:
        """Filter the table to rows matching ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def with_rows(self, df: DataFrame) -> LabelledTable:
        """Apply the same column roles to another DataFrame with the same columns."""
        return replace(self, rows=df)


def project_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Select ``features`` in the given order, followed by the label."""
    return df.selectExpr(*map(quoted, features), quoted(label))


def filter_by_class(df: DataFrame, label: str, value: int) -> DataFrame:
    """Return the rows whose label equals ``value``."""
    return df.where(column(label) == value)
