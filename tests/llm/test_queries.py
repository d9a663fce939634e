"""Test each query on a full table against SQL, a brute-force reference or held-out labels."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from tabselect.llm import queries
from tests.comparison import assert_matches_sql, assert_same_rows, connect, pairwise_auc
from tests.llm import brute_force


@pytest.fixture(scope="module")
def tables(data_dir):
    """Return the path of the dataset with nulls, falling back to the standard dataset of the same size."""
    standard_dir = Path(data_dir("sf0.01"))
    return str(
        standard_dir.with_name("odd")
        if standard_dir.with_name("odd").is_dir()
        else standard_dir
    )


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        connect(tables)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")
        .fetchall()
    )


def test_stored_token_ids(spark, tables, texts):
    token_ids = [brute_force.tokenize_document(text) for text in texts.values()]
    checksums = (
        zlib.crc32(brute_force.pack_token_ids(doc_tokens)) for doc_tokens in token_ids
    )
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_same_rows(queries.stored_token_ids(spark, tables).collect(), list(expected))


def test_exact_neighbours(spark, tables):
    assert_matches_sql(
        queries.exact_neighbours(spark, tables), queries.EXACT_NEIGHBOURS_SQL, tables
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.3),
    ],
)
def test_classifiers_meet_auc_and_recall_targets_on_held_out_documents(
    spark, data_dir, query, label, fold, folds, threshold
):
    tables = data_dir("sf0.1")
    scored_pdf = query(spark, tables).toPandas()
    assert sorted(scored_pdf.doc_id) == sorted(
        connect(tables).sql("SELECT doc_id FROM documents").df().doc_id
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        connect(tables).table("labels").df()
    )
    assert pairwise_auc(held_out_pdf[label], held_out_pdf.score) > 0.95
    assert all(
        (group.predicted == true_label).mean() > 0.9
        for true_label, group in held_out_pdf.groupby(label)
    )


def test_byte_pair_digests(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        token_ids = brute_force.public_encoding().encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                brute_force.sha256(brute_force.pack_token_ids(token_ids)),
                brute_force.sha256(text.encode()),
            )
        )
    assert_same_rows(queries.byte_pair_digests(spark, tables).collect(), expected)


def test_personal_data_spans(spark, tables, texts):
    actual = queries.personal_data_spans(spark, tables).collect()
    extra_matches = defaultdict(list)
    assert sorted(row.doc_id for row in actual) == list(texts)
    for doc_id, *counts, digest, spans in actual:
        rule_spans = brute_force.find_pii_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in rule_spans)
        assert counts == [
            sum(span[0] == pii_type for span in rule_spans)
            for pii_type in brute_force.PII_RULES
        ]
        assert digest == brute_force.sha256(
            serialized_spans.encode()
        ) and spans.startswith(serialized_spans)
        for pii_type, start, end in (
            span.split(":")
            for span in spans.removeprefix(serialized_spans).split(",")
            if span
        ):
            extra_matches[pii_type].append(texts[doc_id][int(start) : int(end)])
    secret_count = sum(
        text.count(marker)
        for text in texts.values()
        for marker in ("token =", "password=", "AKIA")
    )
    # The card rule misses card numbers that are adjacent to other digits.
    assert all(map(brute_force.is_card, extra_matches.pop("account", [])))
    assert {pii_type: len(matches) for pii_type, matches in extra_matches.items()} == {
        "secret": secret_count
    }


def test_near_duplicate_groups(spark, tables, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, tables).collect(),
        brute_force.duplicate_groups(texts, 2),
    )


def test_archived_pages(spark, tables):
    records_df = queries.archived_pages(spark, tables).drop(
        "url_key", "capture_no", "position"
    )
    assert_matches_sql(records_df, queries.ARCHIVED_PAGES_SQL, tables)


def test_approximate_neighbours(spark, tables):
    rows = (
        connect(tables)
        .sql("SELECT vec_id, embedding::DOUBLE[] FROM embeddings")
        .fetchall()
    )
    vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vector and np.isfinite(np.array(vector, float)).all()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force.nearest_neighbours(
            vectors, query_ids, 20
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.approximate_neighbours(spark, tables).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.items() & expected.items()
    ) >= 0.9 * len(expected)


def test_source_mix(spark, tables, texts):
    source_by_doc = dict(
        connect(tables).sql("SELECT doc_id, source FROM documents").fetchall()
    )
    mix_pdf = queries.source_mix(spark, tables).toPandas().sort_values("doc_id")
    source_sizes = Counter()
    for doc_id, text in texts.items():
        source_sizes[source_by_doc[doc_id]] += len(brute_force.words(text))
    assert list(mix_pdf["size"]) == [
        len(brute_force.words(text)) for text in texts.values()
    ]
    assert mix_pdf.taken.between(0, 2 * mix_pdf["size"]).all()
    for source, target in brute_force.mix_targets(
        source_sizes, brute_force.round_robin_weights(source_sizes), 1.5, 2
    ).items():
        source_pdf = mix_pdf[
            [source_by_doc[doc_id] == source for doc_id in mix_pdf.doc_id]
        ]
        assert set(source_pdf.source_size) == {source_sizes[source]} and np.allclose(
            source_pdf.target, target, rtol=1e-12
        )
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
