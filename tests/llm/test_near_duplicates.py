import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from tabselect.llm import hamming_join, near_duplicates
from tabselect.llm.components import connected_components
from tabselect.llm.near_duplicates import NearDuplicateDetector
from tabselect.llm.shingles import ShingleSets
from tabselect.llm.signatures import SignatureScheme
from tabselect.operators import joins
from tabselect.sources.scratch import materialize
from tabselect.sources.shipping import ship_library
from tabselect.sources.tables import create_small_table
from tests.comparison import assert_same_rows, fail_first_attempt, rows_by_key, values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, random_word


def replace_random_words(rng: random.Random, text: str, probability: float) -> str:
    return " ".join(
        random_word(rng) if rng.random() < probability else word
        for word in text.split()
    )


@pytest.mark.parametrize("length", [1, 2, 5])
def test_shingle_set_sizes_and_overlaps_match_python_sets(length):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b",
        "b a",
        "A  B",
        "a b a b a b a b",
        "É",
        "é",
        "a b c d e f",
        "b c d e f g",
    ]
    actual = ShingleSets.of(pa.array(texts), length).each()
    expected = [brute_force.shingles(text, length) for text in texts]
    overlaps = [len(np.intersect1d(left, right)) for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


def test_signature_hamming_distances_match_theoretical_distribution():
    scheme = SignatureScheme()
    windows = [
        (pair_id, range(start, start + 9))
        for pair_id in range(2_000)
        for start in (0, 1)
    ]
    texts = [
        " ".join(f"{pair_id}-{position}" for position in positions)
        for pair_id, positions in windows
    ]
    signatures = scheme.sign(ShingleSets.of(pa.array(texts), 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * scheme.length, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * scheme.length, rel=0.15)
    assert (
        distances.max() <= scheme.radius + scheme.margin
        and scheme.miss_probability(0.8) < 2e-6
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_hamming_join_returns_each_pair_within_radius_exactly_once(
    spark, monkeypatch, errors
):
    monkeypatch.setattr(hamming_join, "TILE_SIDE", 16)
    ship_library(spark)
    scheme = SignatureScheme(chunks=3, chunk_length=4, errors=errors, margin=0, bits=2)
    signatures = np.random.default_rng(errors).integers(
        0, 2 + errors, (150, scheme.length), np.uint8
    )
    rows = [
        (doc_id, 1, bytes(signature), doc_id % 7)
        for doc_id, signature in enumerate(signatures)
    ]
    schema = "id long, n_shingles long, signature binary, block long"
    profiles_df = materialize(create_small_table(spark, rows, schema).repartition(3))

    members_df = materialize(hamming_join.bucket_members(profiles_df, scheme))
    tiles_df = hamming_join.build_remaining_tiles(
        members_df, profiles_df, create_small_table(spark, [], "id long, root long"), []
    )
    pair_arrays = values(
        hamming_join.find_candidate_pairs(tiles_df, scheme, 80), "pairs"
    )
    actual = [sorted(pair) for pairs in pair_arrays for pair in batched(pairs, 2)]
    within_radius = (signatures[:, None] != signatures).sum(axis=2) <= scheme.radius
    assert sorted(actual) == np.argwhere(np.triu(within_radius, 1)).tolist() != []


def test_connected_components_of_chain_stars_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 200)),
        *((node, 200) for node in range(200, 300)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_table(spark, [*edges, (1, None)], "a long, b long")
    )
    assert rows_by_key(components_df, "id", "root") == {
        node: root for node, root in expected.items() if root != node
    }


def edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus of deduplication edge cases, keyed by document ID.

    Covers exact duplicates, a large loosely connected cluster, a chain of edits, pairs at the
    similarity threshold and a passage shared by many documents.
    """
    rng = random.Random(2)
    original = random_prose(rng, 120)
    shared_passage = random_prose(rng, 40)
    edit_chain = [random_prose(rng, 200)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 0.015))
    long_text = random_prose(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        long_text,
        long_text + " end",
        long_text[:150_000],
    ]
    texts += [original.upper()] * 150 + [
        replace_random_words(rng, original, rng.uniform(0, 0.1)) for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {random_prose(rng, rng.randrange(25))}" for _ in range(80)
    ]
    texts += [
        " ".join(f"w{position}" for position in range(num_words))
        for num_words in (5, 6, 8, 9, 80, 101)
    ]
    return dict(zip(rng.sample(range(-500, 5_000), len(texts)), texts))


@pytest.mark.parametrize("length", [2, 5])
def test_groups_match_brute_force_with_small_tiles_hot_keys_and_task_retries(
    spark, monkeypatch, length
):
    monkeypatch.setattr(hamming_join, "TILE_SIDE", 24)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    texts = edge_case_corpus()
    groups_df = NearDuplicateDetector(length).groups(
        fail_first_attempt(documents(spark, list(texts.items())))
    )
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(groups_df.collect(), brute_force.duplicate_groups(texts, length))


def test_drop_removes_duplicates_but_keeps_rows_with_null_id_or_no_words(spark):
    expected = [
        (1, "a b"),
        (3, "c"),
        (None, "a b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs_df = documents(
        spark, [*expected, (1, "a b"), (2, "A  b"), (2, "A  b"), (7, "c")]
    )
    assert_same_rows(
        NearDuplicateDetector().drop(docs_df).collect(),
        documents(spark, expected).collect(),
    )


def test_drop_returns_no_rows_for_empty_input(spark):
    assert NearDuplicateDetector().drop(documents(spark, [])).collect() == []


def test_rejects_threshold_with_high_miss_probability():
    with pytest.raises(ValueError, match="shorter chunks"):
        NearDuplicateDetector(percent=60)
    NearDuplicateDetector(
        percent=60, scheme=SignatureScheme(chunks=25, chunk_length=5, errors=2)
    )
