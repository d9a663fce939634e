"""Mix the sources of a corpus to target weights, using only built-in DataFrame functions.

Each source gets a word budget. The source is first repeated for whole epochs, and the remaining budget is
filled by Efraimidis-Spirakis sampling: a document's key is an exponential variate divided by its quality, and
documents are selected in key order. This is weighted sampling without replacement.

Planning shuffles only keys and sizes, and produces one cutoff key per source. Applying the plan compares each
document's key with that cutoff, which avoids shuffling the text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    map_from_arrays,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tabselect.functions.columns import column, unique_column_name
from tabselect.functions.draws import DEFAULT_SEED, uniform
from tabselect.operators.joins import lookup_join
from tabselect.operators.ordering import running_totals, range_partitioned_totals
from tabselect.sources.scratch import materialize, scratch_path, scratch_scope
from tabselect.sources.tables import write_parquet

MIN_QUALITY = 1e-6

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#$%&*|<>{}~^=\\]+|[!?]{2,}"


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column(text), lit(_WORD)), lit(0)).cast("long")


def prose_quality(text: str = "text") -> Column:
    """Compute a heuristic quality score: 1 for plain prose, 0.5 at one run of markup symbols per 100 bytes."""
    symbol_count = regexp_count(column(text), lit(_SYMBOLS))
    return coalesce(
        1 / (1 + 100 * try_divide(symbol_count, octet_length(column(text)))), lit(1.0)
    )


def _resolve_column(
    col_or_name: Column | str | None, default: Callable[[], Column]
) -> Column:
    if col_or_name is None:
        return default()
    return column(col_or_name) if isinstance(col_or_name, str) else col_or_name


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` maps each source to its weight; unlisted sources are excluded. A sequence of weights is instead
    assigned cyclically to the sources in code point order, nulls last. The total budget is ``budget`` times the
    corpus size. Each source is capped at ``most_epochs`` epochs, and its excess budget is redistributed by weight.

    ``size`` and ``quality`` are column names or expressions, defaulting to ``word_count`` and ``prose_quality``.
    Null or negative sizes count as 0. Qualities that are null, NaN or below ``MIN_QUALITY`` count as that minimum.
    Null is treated as a regular source. Rows with the same id (including null) and quality get the same sampling
    key and are selected or dropped together. Empty input produces an empty plan.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_epochs: int = 2
    size: Column | str | None = None
    quality: Column | str | None = None
    key: str = "doc_id"
    source: str = "source"
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.most_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, budget or number of epochs may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return one row per source: ``source``, ``source_size``, ``target``, whole ``epochs`` and the ``cutoff`` key.

        A source's sampled size differs from its target by at most half the size of the document at the cutoff.
        """
        output_path = scratch_path(docs.sparkSession, "mix")
        with scratch_scope():
            sizes = docs.select(
                self._source().alias("group"),
                self._draw().alias("key"),
                self._size().alias("size"),
            )
            keyed = materialize(
                sizes.groupBy("group", "key").agg(F.sum("size").alias("size"))
            )
            budgets = materialize(
                self._budgets(
                    keyed.groupBy("group").agg(F.sum("size").alias("source_size"))
                )
            )

            remainders = budgets.selectExpr(
                "group", "target - epochs * source_size AS rest"
            ).where("rest > 0")
            candidates = lookup_join(keyed, remainders, "group", "inner")
            totals = range_partitioned_totals(
                candidates, ["group"], [asc("key")], ["size"], keyed.count()
            )
            cutoffs = (
                totals.where("running_size - size / 2 <= rest")
                .groupBy("group")
                .agg(F.max("key").alias("cutoff"))
            )
            plan = budgets.join(cutoffs, "group", "left")
            return write_parquet(
                plan.select(
                    "group.source", "source_size", "target", "epochs", "cutoff"
                ),
                output_path,
            )

    def allot(self, docs: DataFrame, plan: DataFrame | None = None) -> DataFrame:
        """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``."""
        plan = self.plan(docs) if plan is None else plan
        join_key = unique_column_name("group", docs)
        plan_col = unique_column_name("share", docs)
        plan_lookup = plan.select(
            struct("source").alias(join_key), struct("*").alias(plan_col)
        )
        joined = lookup_join(
            docs.withColumn(join_key, self._source()), plan_lookup, join_key
        )
        is_sampled = coalesce(self._draw() <= col(plan_col).cutoff, lit(False))
        new_columns = {
            "size": self._size(),
            "source_size": col(plan_col).source_size,
            "target": col(plan_col).target,
            "copies": coalesce(col(plan_col).epochs, lit(0)) + is_sampled.cast("int"),
        }
        return joined.withColumns(new_columns).drop(join_key, plan_col)

    def take(self, docs: DataFrame, plan: DataFrame | None = None) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per allocated copy."""
        row_col = unique_column_name("row", docs)
        allocated = self.allot(
            docs.withColumn(row_col, struct(*map(column, docs.columns))), plan
        )
        return allocated.select(inline(array_repeat(row_col, col("copies"))))

    def _source(self) -> Column:
        """Wrap the source in a struct to make it a null-safe join key."""
        return struct(column(self.source).cast("string").alias("source"))

    def _size(self) -> Column:
        return greatest(_resolve_column(self.size, word_count).cast("long"), lit(0))

    def _draw(self) -> Column:
        quality = _resolve_column(self.quality, prose_quality).cast("double")
        exponential = -log1p(-uniform(lit(f"mix:{self.seed}"), column(self.key)))
        return exponential / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))

    def _weighted(self, sources: DataFrame, n_sources: int) -> DataFrame:
        name = col("group.source")
        if isinstance(self.weights, Mapping):
            weights = {
                source: float(weight)
                for source, weight in self.weights.items()
                if source is not None
            }
            lookup = map_from_arrays(
                lit(list(weights)).cast("array<string>"), lit(list(weights.values()))
            )
            weight = when(name.isNull(), float(self.weights.get(None, 0))).otherwise(
                try_element_at(lookup, name)
            )
            return sources.withColumn("weight", coalesce(weight, lit(0.0)))
        ranked = running_totals(
            sources.withColumn("one", lit(1)),
            [],
            [name.asc_nulls_last()],
            ["one"],
            n_sources,
        )
        weight_idx = ((col("running_one") - 1) % len(self.weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit(list(map(float, self.weights)))[weight_idx].alias("weight"),
        )

    def _budgets(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` and ``epochs`` to a table of source sizes, using non-iterative water-filling.

        Sorting by cap per unit weight puts the sources that reach their cap first. For each source, assuming all
        earlier ones are capped gives the rest a level in words per unit weight. The true level is the maximum.
        """
        sources = materialize(sources)
        n_sources, corpus_size = sources.agg(count("*"), F.sum("source_size")).first()
        sources = self._weighted(sources, n_sources).withColumn(
            "most", col("source_size") * self.most_epochs
        )
        order = [try_divide("most", "weight").asc(), asc("group")]
        totals = running_totals(
            sources.where("weight > 0"), [], order, ["most", "weight"], n_sources
        )
        remaining_budget = self.budget * (corpus_size or 0) - (
            col("running_most") - col("most")
        )
        remaining_weight = col("total_weight") - col("running_weight") + col("weight")
        words_per_weight = (
            totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
        )

        target = least(col("most").cast("double"), col("weight") * words_per_weight)
        epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0)).cast(
            "int"
        )
        return sources.select(
            "group", "source_size", target.alias("target"), epochs.alias("epochs")
        )
