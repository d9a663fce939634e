"""Encode string columns as numeric indices and assemble feature vectors.

The dictionaries are stored in a distributed table, so column cardinality is unbounded. MLlib's
``StringIndexer`` produces the same codes, but merges all dictionaries in a single process.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    isnull,
    lit,
    octet_length,
    pmod,
    raise_error,
    transform,
    when,
)

from tabselect.functions.columns import (
    array_of,
    column,
    posexplode_columns,
    name_at,
    quoted,
    unique_column_name,
)
from tabselect.functions.execution import add_codegen_barrier, with_pushdown_barrier
from tabselect.operators.cleaning import fill_non_finite, fill_strings
from tabselect.operators.joins import find_hot_keys, salted_join
from tabselect.operators.ordering import running_totals
from tabselect.operators.roles import LabelledTable, code_name
from tabselect.sources import files
from tabselect.sources.scratch import materialize
from tabselect.sources.tables import create_small_table

INLINE_ENTRIES = 2000
BROADCAST_BYTES = 64 * 1024 * 1024

UnseenPolicy = Literal["error", "skip", "keep"]

_CODES_SCHEMA = "column_name string, category string, frequency bigint, code double"
_ENTRIES_PER_SLOT = 3
_ENTRY_OVERHEAD_BYTES = 96
_LOOKUPS_PER_METHOD = 6
_SHORT_TEXT_BYTES = 128


class DictionarySize(NamedTuple):
    entries: int
    text_bytes: int


def category_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count every distinct value of the given columns, including null, in a single scan.

    Returns ``column_name``, ``category`` and ``frequency`` for each ``by`` group.
    """
    return (
        df.select(*map(column, by), posexplode_columns(columns, "string"))
        .groupBy(*map(column, by), "position", col("value").alias("category"))
        .agg(count("*").alias("frequency"))
        .select(
            *map(column, by),
            name_at(columns).alias("column_name"),
            "category",
            "frequency",
        )
    )


@dataclass(frozen=True)
class Codebook:
    """Category-to-code mappings for a set of string columns.

    Codes start at 0 and are assigned by descending frequency, with ties broken in code point order.
    ``table`` has the columns ``column_name``, ``category``, ``frequency`` and ``code``. Null has no code.
    """

    table: DataFrame
    sizes: dict[str, DictionarySize]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], frequencies: DataFrame | None = None
    ) -> Codebook:
        """Fit the codes for all columns in a single scan.

        To skip the scan, pass the precomputed ``category_frequencies`` of the same rows as ``frequencies``.
        Partial counts are summed.
        """
        if not columns:
            return cls(create_small_table(df.sparkSession, [], _CODES_SCHEMA), {})
        if frequencies is None:
            return cls.from_frequencies(category_frequencies(df, columns), columns)
        grouped = frequencies.where(col("column_name").isin(list(columns))).groupBy(
            "column_name", "category"
        )
        return cls.from_frequencies(
            grouped.agg(F.sum("frequency").alias("frequency")), columns
        )

    @classmethod
    def from_frequencies(
        cls, frequencies: DataFrame, columns: Sequence[str]
    ) -> Codebook:
        """Build a codebook from a DataFrame with the ``category_frequencies`` schema."""
        non_null_df = materialize(frequencies.where("category IS NOT NULL"))
        sizes_df = non_null_df.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("category"))
        )
        sizes = dict.fromkeys(columns, DictionarySize(0, 0))
        sizes.update(
            {name: DictionarySize(*size) for name, *size in sizes_df.collect()}
        )
        ranked_df = running_totals(
            non_null_df.withColumn("entry", lit(1)),
            by=["column_name"],
            order=[desc("frequency"), asc("category")],
            amounts=["entry"],
            largest_group=max((size.entries for size in sizes.values()), default=0),
        )
        codes_df = ranked_df.selectExpr(
            "column_name", "category", "frequency", "running_entry - 1D AS code"
        )
        return cls(materialize(codes_df), sizes)

    def save(self, path: str) -> None:
        """Save the dictionaries to a new directory."""
        self.table.write.parquet(path)
        files.write_json(
            self.table.sparkSession, files.join(path, "_sizes.json"), self.sizes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebook:
        sizes = files.read_json(spark, files.join(path, "_sizes.json"))
        table = spark.read.schema(_CODES_SCHEMA).parquet(files.escape_glob(path))
        return cls(table, {name: DictionarySize(*size) for name, size in sizes.items()})

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.sizes)

    def encode(self, df: DataFrame, unseen: UnseenPolicy = "error") -> DataFrame:
        """Replace each codebook column with its codes, appended as ``<column>_index``.

        ``unseen`` controls how null or unseen values are handled: ``error`` fails the job, ``skip`` drops the
        row, and ``keep`` assigns an extra code, one above the column's highest.
        """
        if unseen not in get_args(UnseenPolicy):
            raise ValueError(
                f"unseen must be one of {', '.join(get_args(UnseenPolicy))}, not {unseen}"
            )
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.sizes
        ]
        source_df, code_cols = df, []
        for i, (name, size) in enumerate(self.sizes.items()):
            if i % _LOOKUPS_PER_METHOD == 0:
                df = add_codegen_barrier(df)
            df, code = self._look_up(df, name, source_df)
            unseen_error = raise_error(f"null or unseen category in column {name}")
            temp_col = unique_column_name(f"found{i}", df)
            df = df.withColumn(
                temp_col,
                coalesce(
                    code, unseen_error if unseen == "error" else lit(size.entries)
                ),
            )
            code_cols.append(col(temp_col).alias(code_name(name)))
        encoded_df = df.select(*passthrough_cols, *code_cols)
        if unseen == "skip":
            return (
                encoded_df.withColumn(
                    "_known", with_pushdown_barrier(self.unseen_count() == 0)
                )
                .where("_known")
                .drop("_known")
            )
        return encoded_df

    def unseen_count(self) -> Column:
        """Return an expression counting the null or unseen values in each row encoded with ``keep``."""
        flags = (
            f"int({quoted(code_name(name))} = {size.entries})"
            for name, size in self.sizes.items()
        )
        return expr(" + ".join(flags) or "0")

    def unseen_values(self, df: DataFrame) -> DataFrame:
        """Return ``column_name``, ``category`` and ``frequency`` for every value in ``df`` that has no code."""
        return category_frequencies(df, self.columns).join(
            self.table, ["column_name", "category"], "left_anti"
        )

    @cached_property
    def _short_lookups(self) -> dict[str, Column]:
        """Inline lookup expressions that encode low-cardinality columns without a join."""
        entries_by_col = {
            name: []
            for name, size in self.sizes.items()
            if size.entries <= INLINE_ENTRIES
            and size.text_bytes <= INLINE_ENTRIES * _SHORT_TEXT_BYTES
        }
        inline_df = self.table.where(col("column_name").isin(list(entries_by_col)))
        for name, *entry in inline_df.select(
            "column_name", "code", "category", F.hash("category")
        ).collect():
            entries_by_col[name].append(entry)
        return {
            name: _hash_table_lookup(column(name), entries)
            for name, entries in entries_by_col.items()
        }

    def _look_up(
        self, df: DataFrame, name: str, source_df: DataFrame
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` with any required joins applied, and the column's code expression (null if unmatched).

        A small dictionary is inlined in the query plan as a hash table. A larger one is broadcast if it fits its
        share of ``BROADCAST_BYTES``. Otherwise, only its most frequent values are broadcast and the rest use a
        shuffle join. To avoid skew, that join salts already matched rows and rows with a hot key in ``source_df``.
        """
        if name in self._short_lookups:
            return df, self._short_lookups[name]

        join_key, code_col, rare_code_col = (
            f"_{prefix}{len(df.columns)}" for prefix in ("value", "code", "rare_code")
        )
        size = self.sizes[name]
        budget_bytes = BROADCAST_BYTES // (len(self.sizes) - len(self._short_lookups))
        lookup_df = self.table.where(col("column_name") == name).select(
            "category", "code"
        )

        def broadcast_join(entries_df: DataFrame) -> DataFrame:
            return df.join(
                broadcast(entries_df.toDF(join_key, code_col)),
                column(name) == col(join_key),
                "left",
            )

        if size.entries * _ENTRY_OVERHEAD_BYTES + 2 * size.text_bytes <= budget_bytes:
            return broadcast_join(lookup_df), col(code_col)

        max_entries = budget_bytes // (_ENTRY_OVERHEAD_BYTES + 2 * _SHORT_TEXT_BYTES)
        is_frequent = (col("code") < max_entries) & (
            octet_length("category") <= _SHORT_TEXT_BYTES
        )
        probe_df = broadcast_join(lookup_df.where(is_frequent)).withColumn(
            join_key, when(isnull(code_col), column(name))
        )
        hot_key_hashes = [] if source_df.isStreaming else find_hot_keys(source_df, name)
        joined_df = salted_join(
            probe_df,
            lookup_df.where(~is_frequent).toDF(join_key, rare_code_col),
            join_key,
            "left",
            hot_key_hashes,
        )
        return joined_df, coalesce(code_col, rare_code_col)


def _hash_table_lookup(
    value: Column, entries: Sequence[tuple[float, str, int]]
) -> Column:
    """Look up a value's code in ``(code, category, hash)`` entries, searching only its hash bucket."""
    num_buckets = len(entries) // _ENTRIES_PER_SLOT + 1
    # array_position returns 0 on a miss, so index 0 of each bucket's codes is null.
    categories = [[] for _ in range(num_buckets)]
    codes = [[None] for _ in range(num_buckets)]
    for code, category, category_hash in sorted(entries):
        categories[category_hash % num_buckets].append(category)
        codes[category_hash % num_buckets].append(code)

    def get_bucket(buckets: list, dtype: str) -> Column:
        return from_json(lit(json.dumps(buckets)), f"array<array<{dtype}>>")[
            pmod(F.hash(value), lit(num_buckets))
        ]

    return get_bucket(codes, "double")[
        array_position(get_bucket(categories, "string"), value)
    ]


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder holding the feature names in vector order and the codebook for categorical features."""

    features: tuple[str, ...]
    codebook: Codebook

    @classmethod
    def fit(
        cls,
        table: LabelledTable,
        features: Sequence[str] | None = None,
        frequencies: DataFrame | None = None,
    ) -> Encoder:
        """Fit an encoder on the given features (default: all). ``frequencies`` is passed to ``Codebook.fit``."""
        features = table.features if features is None else tuple(features)
        return cls(
            features,
            Codebook.fit(table.rows, table.only(features).categories, frequencies),
        )

    def save(self, path: str) -> None:
        """Save the dictionaries and feature names to a new directory."""
        self.codebook.save(path)
        files.write_json(
            self.codebook.table.sparkSession,
            files.join(path, "_features.json"),
            self.features,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        return cls(
            tuple(files.read_json(spark, files.join(path, "_features.json"))),
            Codebook.load(spark, path),
        )

    def fill(self, df: DataFrame, categories: bool = True) -> DataFrame:
        """Fill missing values the same way ``LabelledTable`` did for the training data.

        Numeric columns are always filled; categorical columns are filled only if ``categories`` is true.
        """
        filled_df = (
            fill_strings(df, columns=self.codebook.columns) if categories else df
        )
        return fill_non_finite(filled_df, self._numbers)

    def columns(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, then one numeric column per feature. Unseen categories share an extra code."""
        selected_df = df.selectExpr(
            *map(quoted, (*keep, *self.codebook.columns, *self._numbers))
        )
        return self.codebook.encode(selected_df, "keep").selectExpr(
            *map(quoted, (*keep, *self.features))
        )

    def vectors(
        self, df: DataFrame, keep: Sequence[str] = (), output: str = "features"
    ) -> DataFrame:
        """Return the ``keep`` columns, then all features as a single array of doubles."""
        return assemble_features(
            self.columns(df, keep), self.features, output
        ).selectExpr(*map(quoted, (*keep, output)))

    @property
    def _numbers(self) -> list[str]:
        code_cols = set(map(code_name, self.codebook.columns))
        return [name for name in self.features if name not in code_cols]


def index_strings(
    df: DataFrame, columns: Sequence[str], unseen: UnseenPolicy = "error"
) -> DataFrame:
    """Fit a codebook on ``df`` and replace the given string columns with their codes."""
    return Codebook.fit(df, columns).encode(df, unseen)


def assemble_features(
    df: DataFrame, features: Sequence[str], output: str = "features"
) -> DataFrame:
    """Add a column holding the numeric features, in order, as an array of doubles."""
    return df.withColumn(output, array_of(features))


def slice_features(
    vector: Column, features: Sequence[str], selected: Sequence[str]
) -> Column:
    """Extract the ``selected`` features from a vector ordered by ``features``."""
    indices = lit([features.index(name) for name in selected]).cast("array<int>")
    return transform(indices, lambda i: vector[i])
