"""Detect and redact PII with weak supervision, using only DataFrame functions.

Email addresses, IP addresses, payment cards and international phone numbers are detected by rules. For the other
entity types, permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
One scan counts the vote patterns across the corpus. From those counts ``label_model`` estimates labeler reliability
per entity type and trains a classifier, which a second scan applies as a column expression. Text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    concat,
    exp,
    get,
    inline_outer,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tabselect.functions.columns import column
from tabselect.llm.batches import normalized_text
from tabselect.llm.label_model import estimate_reliabilities, fit_classifier
from tabselect.llm.pii_kinds import (
    IMPERSONAL_CUES,
    POSSESSIVES,
    PUBLIC_WORDS,
    RULE_BASED_ENTITY_TYPES,
    VOTE_BASED_ENTITY_TYPES,
    RuleBasedEntityType,
    VoteBasedEntityType,
    any_word_pattern,
)
from tabselect.llm.spans import let, find_matches, replace_spans, sweep_spans
from tabselect.sources import files

ENTITY_TYPES = tuple(
    entity.name for entity in (*RULE_BASED_ENTITY_TYPES, *VOTE_BASED_ENTITY_TYPES)
)
LABELERS = (
    "format",
    "filler",
    "known_part",
    "public_word",
    "cue",
    "owner",
    "impersonal_cue",
)
SPAN_FEATURES = ("is_assigned", "starts_sentence", "is_long", "is_grouped")

_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}_-])(?:{'|'.join(entity.pattern for entity in VOTE_BASED_ENTITY_TYPES)})(?![\p{{L}}\p{{N}}])"
_PLACEHOLDER_PATTERN = r"(.)\1{5}|1234567|^(\p{L}++) \2(?!\p{L})|^[12][0-9]{3}[./-][01][0-9][./-][0-3][0-9]$"


def _dispatch_by_entity_type(
    type_index: Column, build_expr: Callable[[VoteBasedEntityType], Column]
) -> Column:
    """Select the expression for the vote-based entity type at ``type_index``."""
    return coalesce(
        *(
            when(type_index == i, build_expr(entity))
            for i, entity in enumerate(VOTE_BASED_ENTITY_TYPES)
        )
    )


def _labeler_votes(type_index: Column, value: Column, left_context: Column) -> Column:
    """Return an array of votes in ``LABELERS`` order: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote(condition: Column, sign: int) -> Column:
        return when(condition, sign).otherwise(0)

    is_well_formed = _dispatch_by_entity_type(
        type_index, lambda entity: entity.is_well_formed(value)
    )
    return array(
        coalesce(2 * is_well_formed.cast("int") - 1, lit(0)),
        vote(value.rlike(_PLACEHOLDER_PATTERN), -1),
        vote(
            _dispatch_by_entity_type(
                type_index, lambda entity: value.rlike(entity.gazetteer)
            ),
            1,
        ),
        vote(value.rlike(any_word_pattern(PUBLIC_WORDS)), -1),
        vote(
            _dispatch_by_entity_type(
                type_index,
                lambda entity: left_context.rlike(
                    any_word_pattern(entity.cues) + r"[^\n]{0,20}\z"
                ),
            ),
            1,
        ),
        vote(left_context.rlike(any_word_pattern(POSSESSIVES) + r"[^.\n]{0,24}\z"), 1),
        vote(
            left_context.rlike(any_word_pattern(IMPERSONAL_CUES) + r"[^\n]{0,12}\z"), -1
        ),
    )


def _span_features(value: Column, left_context: Column) -> Column:
    """Return the binary ``SPAN_FEATURES``, which are used by the classifier but not by any labeler."""
    flags = [
        left_context.rlike(r"""[=:] ?["']?\z"""),
        left_context.rlike(r"(?:^|[.!?] |\n)\z"),
        length(value) > 16,
    ]
    return array(*flags, value.rlike("[ ./-]")).cast("array<int>")


def _find_rule_based_spans(text: Column, entity: RuleBasedEntityType) -> Column:
    valid = F.filter(
        find_matches(text, entity.pattern, text.rlike(entity.clue)),
        lambda match: entity.is_valid(match["value"]),
    )
    return transform(
        valid,
        lambda match: match.withField("kind", lit(ENTITY_TYPES.index(entity.name))),
    )


def _find_candidate_spans(text: Column) -> Column:
    def infer_type(value: Column) -> Column:
        cases = [
            when(
                value.rlike(rf"^(?:{entity.pattern})\z"),
                ENTITY_TYPES.index(entity.name),
            )
            for entity in VOTE_BASED_ENTITY_TYPES[:-1]
        ]
        return coalesce(*cases, lit(len(ENTITY_TYPES) - 1))

    return transform(
        find_matches(text, _CANDIDATE_PATTERN),
        lambda match: match.withField("kind", infer_type(match["value"])),
    )


def _is_rule_based(span: Column) -> Column:
    return span["kind"] < len(RULE_BASED_ENTITY_TYPES)


def _find_spans_with_evidence(text: str) -> Column:
    """Return all rule-based spans, plus the non-overlapping candidates with their votes and features as ``evidence``."""

    def drop_overlapping_candidates(
        sorted_spans: Column, max_prior_ends: Column
    ) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            next_start = coalesce(get(sorted_spans, i + 1)["start"], span["end"])
            return _is_rule_based(span) | (
                (max_prior_ends[i] <= span["start"]) & (span["end"] <= next_start)
            )

        return F.filter(sorted_spans, should_keep)

    def add_evidence(span: Column) -> Column:
        votes = _labeler_votes(
            span["kind"] - len(RULE_BASED_ENTITY_TYPES), span["value"], span["before"]
        )
        evidence = when(
            ~_is_rule_based(span),
            concat(votes, _span_features(span["value"], span["before"])),
        )
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            evidence.alias("evidence"),
        )

    def find_spans(text: Column) -> Column:
        return concat(
            *(
                _find_rule_based_spans(text, entity)
                for entity in RULE_BASED_ENTITY_TYPES
            ),
            _find_candidate_spans(text),
        )

    return transform(
        sweep_spans(
            let(normalized_text(text), find_spans), drop_overlapping_candidates
        ),
        add_evidence,
    )


def vote_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count candidate spans by ``kind`` and ``evidence`` pattern, giving at most 3,072 rows per entity type."""
    spans = docs.select(inline_outer(_find_spans_with_evidence(text)))
    return spans.groupBy("kind", "evidence").count().where("evidence IS NOT NULL")


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and span classifier weights for each vote-based entity type.

    A candidate span is accepted if its predicted probability is at least ``threshold``.
    """

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, Sequence[float]]
    threshold: float = 0.7

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "PiiModel":
        """Fit on all texts, without labels. Entity types with no candidates keep the prior reliabilities."""
        return cls.from_counts(vote_counts(docs, text).collect())

    @classmethod
    def from_counts(cls, patterns: Sequence[Row] = ()) -> "PiiModel":
        """Fit a model from the collected rows of ``vote_counts``."""
        reliabilities, weights = {}, {}
        for entity in VOTE_BASED_ENTITY_TYPES:
            rows = sorted(
                [*row.evidence, row["count"]]
                for row in patterns
                if ENTITY_TYPES[row.kind] == entity.name
            )
            matrix = np.array(rows, float).reshape(
                -1, len(LABELERS) + len(SPAN_FEATURES) + 1
            )
            votes = matrix[:, : len(LABELERS)]
            features = matrix[:, len(LABELERS) : -1]
            counts = matrix[:, -1]
            estimates = estimate_reliabilities(votes, counts)
            reliabilities[entity.name] = dict(zip(LABELERS, estimates.tolist()))
            weights[entity.name] = fit_classifier(
                votes, features, counts, estimates
            ).tolist()
        return cls(reliabilities, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiModel":
        return cls(**files.read_json(spark, path))

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``pii_spans`` (``kind``, ``start``, ``end``, ``confidence``), in ``ENTITY_TYPES`` order, then by start.

        Texts are not truncated. Rule-based spans have confidence 1 and may overlap those of another rule-based type;
        vote-based spans never overlap any span. Null or empty texts have no spans, and duplicate rows get the same spans.
        """
        named_spans = transform(
            self._spans(text),
            lambda span: span.withField("kind", lit(list(ENTITY_TYPES))[span["kind"]]),
        )
        return docs.withColumn("pii_spans", named_spans)

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span with its type tag, e.g. ``<EMAIL>``. All rows are kept; null and PII-free texts are unchanged."""
        tags = lit([f"<{name.upper()}>" for name in ENTITY_TYPES])
        spans = transform(
            self._spans(text),
            lambda span: struct(
                *(span[name].alias(name) for name in ("start", "end", "kind"))
            ),
        )
        redacted = let(
            spans,
            lambda detected: replace_spans(
                column(text), detected, lambda span: tags[span["kind"]]
            ),
        )
        return docs.withColumn(text, redacted)

    def _spans(self, text: str) -> Column:
        weights_by_type = lit(
            [list(self.weights[entity.name]) for entity in VOTE_BASED_ENTITY_TYPES]
        )

        def score_span(span: Column) -> Column:
            weights = get(weights_by_type, span["kind"] - len(RULE_BASED_ENTITY_TYPES))
            terms = zip_with(
                array_prepend(span["evidence"], 1),
                weights,
                lambda value, weight: value * weight,
            )
            logit = aggregate(terms, lit(0.0), lambda total, term: total + term)
            confidence = when(_is_rule_based(span), 1.0).otherwise(
                1 / (1 + exp(-logit))
            )
            return span.withField("confidence", confidence).dropFields("evidence")

        spans = transform(_find_spans_with_evidence(text), score_span)
        return sort_array(
            F.filter(spans, lambda span: span["confidence"] >= self.threshold)
        )
