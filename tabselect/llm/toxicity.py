"""Score texts for toxicity with the weighted grammar from the ``abuse_grammar`` module.

A clause's weight is the sum, over all grammar paths through it, of the path weight times the weight of the selected
term. A text with total clause weight ``w`` is toxic with probability ``1 - exp(-background - w)``.
Training on labelled documents adds words and stems to the built-in terms and fits every term's weight.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from tabselect.functions.columns import unique_column_name
from tabselect.functions.execution import with_pushdown_barrier
from tabselect.llm.abuse_grammar import (
    FOCUS,
    INSULT,
    PLAIN,
    CONTEXT_WINDOW,
    STOP,
    VIOLENCE,
    WORD_CLASSES,
    RuleWeights,
    build_abuse_grammar,
)
from tabselect.llm.batches import (
    BoundedCache,
    rebatch_by_bytes,
    prepare_workers,
    normalized_text,
)
from tabselect.llm.samples import sample_labelled_texts
from tabselect.sources import files
from tabselect.sources.scratch import materialize, scratch_scope

# A single term with this weight in a neutral clause gives a toxicity probability of 0.5.
DEFAULT_TERM_WEIGHT = 0.7
STEM_MARK = "*"
STEM_LENGTHS = range(4, 10)

_WORD = r"\p{L}+(?:'\p{L}+)?"
_TOKEN = regex.compile(_WORD + r"""|[.!?,;"“”„«»]""")
_FOCUS_OR_STOP = regex.compile(f"[{INSULT}{VIOLENCE}{STOP}]|$")
_BEYOND_CONTEXT_WINDOW = regex.compile(f"{PLAIN}{{{CONTEXT_WINDOW + 1},}}")
_WORD_TO_CLASS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}
_BUILT_IN_TERMS = [
    word for word, symbol in _WORD_TO_CLASS.items() if symbol in (INSULT, VIOLENCE)
]

_CACHE_SIZE = 200_000
_MAX_CACHED_PATTERN_LENGTH = 200

# Thresholds for adding a term: the number of toxic texts containing it, its toxic-to-clean frequency ratio, and its
# log-likelihood ratio against chance. About five occurrences, all in toxic texts, meet the last threshold.
_MIN_DOCUMENTS = 3
_MIN_RATE_RATIO = 20.0
_MIN_EVIDENCE = 11.0

_PRIOR_STRENGTH = 1.0
_FIT_ITERATIONS = 300


class Clause(NamedTuple):
    """A clause matched by the grammar, with the total weight of the paths that select each of its terms."""

    words: list[str]
    paths: Counter


class _Matcher:
    """Apply the grammar to only those lines of a text that contain at least one term."""

    def __init__(self, terms: Mapping[str, float], rules: RuleWeights):
        self._terms = terms
        self._grammar = build_abuse_grammar(rules)
        self._finder = ahocorasick.Automaton()
        for term in terms:
            self._finder.add_word(term.removesuffix(STEM_MARK), term)
        self._finder.make_automaton()
        self._symbols = BoundedCache(self._symbol, _CACHE_SIZE)
        self._patterns = BoundedCache(self._path_weights, _CACHE_SIZE)

    def clauses(self, text: str) -> Iterator[Clause]:
        text = text.lower()
        if self._terms and self._mentions_term(text):
            for line in filter(
                self._mentions_term, text.replace("’", "'").splitlines()
            ):
                yield from self._line_clauses(_TOKEN.findall(line))

    def _mentions_term(self, text: str) -> bool:
        return any(self._finder.iter(text))

    def _line_clauses(self, words: list[str]) -> Iterator[Clause]:
        symbols = "".join(map(self._symbols.__getitem__, words))
        # No rule looks beyond the context window, so truncating longer runs of plain words lets many lines share a cache key.
        pattern = _BEYOND_CONTEXT_WINDOW.sub(PLAIN * CONTEXT_WINDOW, symbols)
        is_cacheable = len(pattern) <= _MAX_CACHED_PATTERN_LENGTH
        weights = iter(
            self._patterns[pattern] if is_cacheable else self._path_weights(pattern)
        )
        start, path_weights = 0, Counter()
        for match in _FOCUS_OR_STOP.finditer(symbols):
            if match[0] in (INSULT, VIOLENCE):
                path_weights[self._term(words[match.start()])] += next(weights)
                continue
            if path_weights:
                yield Clause(words[start : match.start()], path_weights)
            start, path_weights = match.end(), Counter()

    def _path_weights(self, pattern: str) -> list[float]:
        weights = self._grammar.weights_writing(FOCUS, pattern)
        return [
            weight
            for symbol, weight in zip(pattern, weights)
            if symbol in (INSULT, VIOLENCE)
        ]

    def _term(self, word: str) -> str | None:
        """Return the word if it is a known term, otherwise its longest matching stem, or None."""
        stems = (
            word[:length] + STEM_MARK
            for length in reversed(STEM_LENGTHS)
            if length <= len(word)
        )
        return next((term for term in (word, *stems) if term in self._terms), None)

    def _symbol(self, word: str) -> str:
        symbol = _WORD_TO_CLASS.get(word, INSULT)
        return (
            PLAIN
            if symbol in (INSULT, VIOLENCE) and self._term(word) is None
            else symbol
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of lowercase words and stems ending in ``*``. The default model needs no labelled data."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_BUILT_IN_TERMS, DEFAULT_TERM_WEIGHT)
    )
    background: float = 0.01
    rules: RuleWeights = RuleWeights()

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``toxicity``, from 0 to 1, and ``worst_clause``, the words of the highest-weighted clause.

        Texts are scored in full, without a shuffle. Null, empty and unmatched texts get the background probability
        and a null ``worst_clause``. Ties go to the first clause. Duplicate rows get the same score.
        """
        result = self._judgement(docs.sparkSession, text)
        return docs.withColumns(
            {name: result[name] for name in ("toxicity", "worst_clause")}
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows whose toxicity is below the threshold, with their columns unchanged."""
        score_col = unique_column_name("toxicity", docs)
        # Without the barrier, predicate pushdown would move the scoring below a repartition meant to parallelize it.
        scored_df = docs.withColumn(
            score_col,
            with_pushdown_barrier(self._judgement(docs.sparkSession, text)["toxicity"]),
        )
        return scored_df.where(col(score_col) < threshold).drop(score_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file whose terms can be inspected and edited."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = files.read_json(spark, path)
        return cls(
            params["terms"], params["background"], RuleWeights(**params["rules"])
        )

    def _judgement(self, spark: SparkSession, text: str) -> Column:
        model_bc = self._on_executors(spark)
        dtype = pa.struct({"toxicity": pa.float64(), "worst_clause": pa.string()})

        @arrow_udf("toxicity double, worst_clause string")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(map(model_bc.value.judge, texts.to_pylist()), dtype)
                for texts in rebatch_by_bytes(batches)
            )

        return score_texts(normalized_text(text))

    def judge(self, text: str) -> tuple[float, str | None]:
        """Return the toxicity score and highest-weighted clause of a single text."""
        clauses = list(self._matcher.clauses(text))
        weights = [
            sum(self.terms[term] * weight for term, weight in clause.paths.items())
            for clause in clauses
        ]
        worst_clause = " ".join(clauses[np.argmax(weights)].words) if clauses else None
        return float(-np.expm1(-self.background - sum(weights))), worst_clause

    def exposure(self, text: str) -> list[tuple[str, float]]:
        """Return each term in the text with the total weight of the grammar paths that select it."""
        path_weights = Counter()
        for clause in self._matcher.clauses(text):
            path_weights.update(clause.paths)
        return list(path_weights.items())

    @cached_property
    def _matcher(self) -> _Matcher:
        return _Matcher(self.terms, self.rules)

    def _on_executors(self, spark: SparkSession) -> Broadcast:
        prepare_workers(spark)
        return spark.sparkContext.broadcast(replace(self))

    def reweighted(self, sample: DataFrame) -> "ToxicityModel":
        """Return a model with the same terms and weights refitted on a bounded sample of ``id``, ``text`` and ``label``.

        Expectation-maximisation splits the responsibility for each toxic text between its terms and the background.
        A prior regularizes each term towards its current weight.
        """
        model_bc = self._on_executors(sample.sparkSession)
        dtype = pa.list_(pa.struct({"term": pa.string(), "weight": pa.float64()}))

        @arrow_udf("array<struct<term: string, weight: double>>")
        def compute_exposures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(map(model_bc.value.exposure, texts.to_pylist()), dtype)
                for texts in rebatch_by_bytes(batches)
            )

        table = (
            sample.select("id", "label", compute_exposures("text").alias("found"))
            .toArrow()
            .sort_by("id")
        )
        matches = table["found"].combine_chunks()
        labels = table["label"].to_numpy()
        doc_indices = pc.list_parent_indices(matches).to_numpy()
        exposure = matches.flatten().field("weight").to_numpy()
        term_ids = pc.index_in(
            matches.flatten().field("term"), pa.array(self.terms.keys(), pa.string())
        ).to_numpy()

        weights = prior = np.array(list(self.terms.values()))
        background = self.background
        for _ in range(_FIT_ITERATIONS):
            label_ratios = labels / -np.expm1(
                -background
                - np.bincount(doc_indices, weights[term_ids] * exposure, len(labels))
            )
            expected_counts = weights * np.bincount(
                term_ids, label_ratios[doc_indices] * exposure, len(prior)
            )
            weights = (expected_counts + _PRIOR_STRENGTH * prior) / (
                np.bincount(term_ids, exposure, len(prior)) + _PRIOR_STRENGTH
            )
            background = (
                background * label_ratios.sum() + _PRIOR_STRENGTH * self.background
            ) / (len(labels) + _PRIOR_STRENGTH)
        return replace(
            self,
            terms=dict(zip(self.terms, weights.tolist())),
            background=float(background),
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    training_rows: int = 30_000,
    max_new_terms: int = 2_000,
    initial_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Learn up to ``max_new_terms`` additional terms and fit all weights on at most ``training_rows`` labelled documents.

    Null labels are ignored, and duplicate ids count once. If there are no labels, the result equals ``initial_model``.
    """
    sample = materialize(
        sample_labelled_texts(docs, labels, label, key, text, training_rows)
    )
    terms = dict.fromkeys(
        _select_discriminative_terms(sample, max_new_terms), DEFAULT_TERM_WEIGHT
    ) | dict(initial_model.terms)
    return replace(initial_model, terms=terms).reweighted(sample)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems significantly overrepresented in toxic texts, by descending log-likelihood ratio."""
    word_counts = materialize(_word_counts(sample))
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    base_rate = total_toxic / (total_toxic + total_clean)

    word = col("word")
    stems = [
        when(F.length(word) >= n, concat(left(word, lit(n)), lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", explode(array_compact(array(word, *stems))))
    term_counts = terms.groupBy("term").agg(
        F.sum("contexts").alias("toxic"),
        F.sum("clean").alias("clean"),
        bit_or("documents").alias("documents"),
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = try_divide(toxic, toxic + clean)
    llr = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    discriminative_terms = term_counts.where(
        (toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean)
        & (llr >= _MIN_EVIDENCE)
        & (bit_count("documents") >= _MIN_DOCUMENTS)
    )
    return [
        row.term
        for row in discriminative_terms.orderBy(llr.desc(), "term").take(max_terms)
    ]


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count each word's occurrences in clean and toxic texts, and its distinct contexts (preceding words) in toxic texts.

    Duplicate texts share contexts, so counting distinct contexts keeps their ordinary words from appearing toxic.
    ``documents`` is a 64-bit bitmap of hashed toxic document ids, which is enough to check a small minimum count.
    """
    texts = sample.select(
        "id", "label", regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")
    )
    clean_df = texts.where("label = 0").select(explode("words").alias("word"))
    clean_df = clean_df.groupBy("word").agg(count("*").alias("clean"))

    previous_words = array_prepend("words", "").alias("before")
    bigrams = texts.where("label = 1").select(
        "id", inline(arrays_zip("words", previous_words)).alias("word", "before")
    )
    doc_bit = expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) AS int))")
    contexts = (
        bigrams.dropna()
        .groupBy("word", "before")
        .agg(count("*").alias("uses"), F.min("id").alias("id"))
    )
    toxic_df = contexts.groupBy("word").agg(
        F.sum("uses").alias("toxic"),
        count("*").alias("contexts"),
        bit_or(doc_bit).alias("documents"),
    )
    return toxic_df.join(clean_df, "word", "full").fillna(0)
