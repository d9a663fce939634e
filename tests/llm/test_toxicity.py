import math
import random
from itertools import product

import pytest

from tabselect.llm import abuse_grammar as grammar
from tabselect.llm.samples import sample_labelled_texts
from tabselect.llm.toxicity import ToxicityModel, fit_toxicity
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, executed_plan, rows_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered_documents,
    random_prose,
    random_word,
)

# Synthetic abusive sentences used as test data.
TOXIC = [
    "You are an idiot.",
    "I will kill you",
    "It's not my fault, you moron!",
    "Du bist ein Trottel",
    "YOU’RE SCUM",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "She said you are an idiot.",
    'The sign read "Go away. You are scum".',
    "Kill the process first.",
    "Take out the trash.",
    "The pigment is idiotproof.",
]


@pytest.fixture(scope="module")
def built_in():
    return ToxicityModel()


@pytest.mark.parametrize("text", TOXIC + HARMLESS)
def test_toxicity_depends_on_clause_context_not_just_keywords(built_in, text):
    assert (built_in.judge(text)[0] >= 0.7) == (text in TOXIC)


def test_negation_and_reported_speech_end_at_sentence_boundary(built_in):
    for prefix in ("He said nothing.", "Not now!", '"Hello".', "Never\n"):
        assert built_in.judge(f"{prefix} You idiot") == built_in.judge("You idiot")
    assert (
        built_in.judge("What trash. You are a moron. So dumb.")[1] == "you are a moron"
    )


def paths(transducer, symbols: str):
    """Return the output and weight of every accepting path by exhaustively following all arcs."""
    partial_paths = [(start, "", 1.0) for start in transducer.starts]
    for symbol in symbols:
        partial_paths = [
            (arc.target, output + arc.output, weight * arc.weight)
            for state, output, weight in partial_paths
            for arc in transducer.arcs[state][symbol]
        ]
    return [
        (output, weight)
        for state, output, weight in partial_paths
        if state in transducer.finals
    ]


def test_composition_matches_applying_transducers_sequentially():
    rule_weights = grammar.RuleWeights()
    rng = random.Random(1)
    composed = grammar.build_abuse_grammar()
    matchers = [
        grammar.build_insult_transducer(),
        grammar.build_threat_transducer(rule_weights.without_intent),
    ]
    context_rules = [
        grammar.build_target_transducer(rule_weights.aimed),
        grammar.build_negation_transducer(rule_weights.negated),
        grammar.build_reported_speech_transducer(rule_weights.reported),
    ]
    for _ in range(300):
        symbols = "".join(
            rng.choices(
                grammar.ALPHABET.replace(grammar.FOCUS, ""), k=rng.randrange(12)
            )
        )
        expected = [0.0] * len(symbols)
        for output, weight in (
            path for matcher in matchers for path in paths(matcher, symbols)
        ):
            expected[output.index(grammar.FOCUS)] += weight * math.prod(
                paths(rule, output)[0][1] for rule in context_rules
            )
        assert composed.weights_writing(grammar.FOCUS, symbols) == pytest.approx(
            expected
        )


@pytest.mark.parametrize(("cue", "between"), list(product(["not", "you"], range(8))))
def test_cue_applies_only_within_context_window(built_in, cue, between):
    is_cue_ignored = (
        built_in.judge(f"{cue} {'la ' * between}idiot")[0] == built_in.judge("idiot")[0]
    )
    assert is_cue_ignored == (between >= grammar.CONTEXT_WINDOW)


def labelled_corpus(seed: int, size: int) -> list[tuple[str, int]]:
    """Generate labelled prose where every fifth text contains synthetic insults with a common stem.

    Some of the non-toxic texts contain the word "garbage".
    """
    rng, rows = random.Random(seed), []
    for i in range(size):
        passages = [random_prose(rng, 15) for _ in range(4)]
        injected_words = [
            f"grulk{random_word(rng)}" if i % 5 == 0 else "garbage" * (i % 5 == 1)
            for _ in passages
        ]
        rows.append(
            (" ".join(map(" ".join, zip(passages, injected_words))), int(i % 5 == 0))
        )
    return rows


def test_fit_learns_toxic_stems_and_harmless_words_without_overfitting_to_duplicates(
    spark, tmp_path
):
    training_rows = (
        labelled_corpus(1, 200)
        + [("quaint wombat recipes, you grulkba grulkdo", 1)] * 60
    )
    labels_df = create_small_table(
        spark, enumerate(label for _, label in training_rows), "doc_id long, toxic int"
    )
    model = fit_toxicity(
        numbered_documents(spark, [text for text, _ in training_rows]), labels_df
    )
    held_out = [*labelled_corpus(2, 100), ("quaint wombat recipes", 0)]
    scores = rows_by_key(
        model.score(numbered_documents(spark, [text for text, _ in held_out])),
        "doc_id",
        "toxicity",
    )
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(len(held_out))] == [
        label for _, label in held_out
    ]
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


def test_scores_edge_case_duplicate_and_long_texts(spark, built_in):
    filler = random_prose(random.Random(3), 100_000).replace("\n", "")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "you idiot"),
        (None, "you idiot"),
        (50, filler + " you idiot"),
    ]
    docs_df = documents(spark, [*rows, (51, "idiot " * 20_000)])
    scored_df = built_in.score(docs_df)
    clean_score = built_in.judge("")[0]
    toxic_score = built_in.judge("you idiot")[0]
    expected = [
        *((doc_id, clean_score) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (None, toxic_score),
        (None, toxic_score),
        (50, toxic_score),
        (51, 1.0),
    ]
    assert_same_rows(scored_df.select("doc_id", "toxicity").collect(), expected)
    assert 0 < clean_score < 0.1 and set(values(scored_df, "score")) == {"extra"}
    assert_same_rows(
        built_in.drop_toxic(docs_df, 0.7).collect(),
        docs_df.where("doc_id < 50").collect(),
    )


def test_scoring_does_not_shuffle(spark, built_in):
    assert "Exchange" not in executed_plan(
        built_in.score(spark.range(3).selectExpr("string(id) AS text"))
    )


@pytest.mark.parametrize(
    "marks", [[], [(0, None), (None, 1), (1, 7)]], ids=["empty", "unusable"]
)
def test_fit_falls_back_to_built_in_grammar_without_valid_labels(
    spark, built_in, marks
):
    docs_df = numbered_documents(spark, EDGE_CASE_TEXTS[: 3 * len(marks)])
    model = fit_toxicity(
        docs_df, create_small_table(spark, marks, "doc_id long, toxic int")
    )
    assert model.terms == pytest.approx(
        built_in.terms
    ) and model.background == pytest.approx(built_in.background)
    assert model.score(docs_df).count() == docs_df.count()


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    docs_df = spark.range(3_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(-500, 2_000).selectExpr(
        "id AS doc_id", "id % 2 = 0 AS toxic"
    )
    expected = sample_labelled_texts(
        docs_df, labels_df, "toxic", "doc_id", "text", 100
    ).collect()
    actual_df = sample_labelled_texts(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df),
        "toxic",
        "doc_id",
        "text",
        100,
    )
    assert len(expected) == 100
    assert_same_rows(actual_df.collect(), expected)


def test_drop_toxic_scores_texts_after_repartition(spark):
    # The insult is synthetic test data.
    docs_df = numbered_documents(
        spark, ["a calm remark", "You are a worthless idiot.", None]
    )
    filtered_df = ToxicityModel().drop_toxic(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns and sorted(
        values(filtered_df, "doc_id")
    ) == [0, 2]
    assert executed_plan(filtered_df).index("ArrowEvalPython") < executed_plan(
        filtered_df
    ).index("Exchange")
