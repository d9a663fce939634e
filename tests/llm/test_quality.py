import random

import numpy as np
import pyarrow as pa
import pytest

from tabselect.llm.boosting import BoostingConfig, fit_trees, sigmoid
from tabselect.llm.quality import QualityModel, fit_quality, with_statistics
from tabselect.llm.text_statistics import compute_text_statistics
from tabselect.sources.tables import create_small_table
from tests.comparison import executed_plan, rows_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered_documents,
    random_prose,
)


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["x y", "The cat.\nthe cat | 7\nThe cat."])
    actual = {
        name: column[1] for name, column in compute_text_statistics(texts).items()
    }
    expected = {
        "bytes": 29,
        "upper_case_share": 2 / 29,
        "symbol_share": 1 / 29,
        "words": 8,
        "mean_word_length": 22 / 8,
        "stop_word_share": 3 / 8,
        "top_word_share": 3 / 8,
        "distinct_word_share": 5 / 8,
        "distinct_trigram_share": 1,
        "lines": 3,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
        "repeated_line_byte_share": 8 / 27,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_flat_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    features[:, 3] = 7
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.4)).astype(int)
    trees = fit_trees(features[:3_000], labels[:3_000])
    probabilities = trees.probability(features[3_000:])
    assert np.mean((probabilities > 0.5) == labels[3_000:]) > 0.96

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= trees.features.shape[1]:
            return trees.leaves[tree, node - trees.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + (
                1
                if row[trees.features[tree, node]] <= trees.thresholds[tree, node]
                else 2
            ),
        )

    expected_logits = [
        trees.base + sum(traverse(row, tree) for tree in range(len(trees.leaves)))
        for row in features[3_000:3_050]
    ]
    assert probabilities[:50] == pytest.approx(sigmoid(np.array(expected_logits)))


def test_single_stump_takes_newton_step_at_best_split():
    features = np.array([[1.0], [2.0], [4.0], [5.0]])
    labels = np.array([0, 0, 1, 1])
    stump = fit_trees(
        features, labels, BoostingConfig(trees=1, depth=1, learning_rate=1)
    )
    assert (stump.base, stump.thresholds.tolist()) == (0, [[3]])
    assert stump.leaves[0] == pytest.approx([-1 / 1.5, 1 / 1.5])


def labelled_corpus(seed: int, size: int) -> list[tuple[str, int]]:
    """Generate clean prose (label 1) and prose corrupted into menus, all caps or repeated lines (label 0)."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: " | ".join(text.split()),
        lambda text: text.upper() + "!!!",
        lambda text: f"{text[:40]}\n" * 20,
    ]
    texts = (random_prose(rng, rng.randint(40, 200)) for _ in range(size))
    return [
        (corruptions[i % 6](text), 0) if i % 6 < 3 else (text, 1)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*labelled_corpus(1, 300), (None, 0), ("unlabelled", None))
    return fit_quality(
        numbered_documents(spark, texts),
        create_small_table(spark, enumerate(labels), "doc_id long, quality int"),
    )


def test_reloaded_model_classifies_held_out_texts(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    model = QualityModel.load(spark, str(tmp_path / "model.json"))
    texts, labels = zip(*labelled_corpus(2, 200))
    scores = rows_by_key(
        model.score(numbered_documents(spark, texts)), "doc_id", "quality"
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == label for doc_id, label in enumerate(labels)]
        )
        > 0.98
    )


def test_scores_edge_case_duplicate_and_long_texts_without_truncation(spark, model):
    prose = random_prose(random.Random(3), 20_000)
    texts = [*EDGE_CASE_TEXTS, prose, prose, prose + " | ".join(prose.split()) * 30]
    scores = rows_by_key(
        model.score(numbered_documents(spark, texts)), "doc_id", "quality"
    )
    *_, clean_score, duplicate_score, corrupted_score = (
        scores[doc_id] for doc_id in range(len(texts))
    )
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert clean_score == duplicate_score > 0.5 > corrupted_score
    assert set(
        with_statistics(documents(spark, [(None, None)])).first().statistics
    ) == {0}


def test_untrained_model_scores_one_half_without_shuffle(spark):
    untrained_model = fit_quality(
        documents(spark, []), create_small_table(spark, [], "doc_id long, quality int")
    )
    scored_df = untrained_model.score(spark.range(3).selectExpr("string(id) AS text"))
    assert values(scored_df, "quality") == [
        0.5
    ] * 3 and "Exchange" not in executed_plan(scored_df)
    assert untrained_model.score(documents(spark, [])).collect() == []
