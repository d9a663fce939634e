import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc

from tabselect.llm import token_store, tokenizing
from tabselect.llm.token_store import OrcLayout, TokenStore
from tabselect.llm.tokenizing import DocumentTokenizer
from tabselect.llm.vocabularies import vocabulary_path
from tests.comparison import assert_same_rows, fail_first_attempt, values
from tests.llm.brute_force import tokenize_document
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered_documents,
    random_prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(
        vocabulary_path("word_bpe_49k.json"), 2, by_word=True
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return {2 * i: random_prose(rng, 150) for i in range(2_000)}


@pytest.fixture(scope="module")
def store(spark, tokenizer, texts, tmp_path_factory):
    layout = OrcLayout(stripe_bytes=1 << 16, rows_per_group=1_000, compression="none")
    path = str(tmp_path_factory.mktemp("tokens") / "store [1]")
    docs_df = fail_first_attempt(documents(spark, list(texts.items())))
    return TokenStore.write(docs_df, path, tokenizer, shards=2, layout=layout)


def expected_rows(texts: dict) -> list[tuple]:
    token_ids = [tokenize_document(text) for text in texts.values()]
    return list(
        zip(
            texts,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


def scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_files_contain_all_documents_sorted_by_id(store, texts):
    assert_same_rows(store.read().collect(), expected_rows(texts))
    part_files = sorted(Path(store.path, "tokens").glob("*.orc"))
    assert len(part_files) == 2
    assert [
        doc_id
        for part_file in part_files
        for doc_id in orc.read_table(part_file)["doc_id"].to_pylist()
    ] == list(texts)


def test_token_ids_are_run_length_encoded_and_stripes_are_read_in_parallel(
    spark, store, texts
):
    part_file = next(Path(store.path, "tokens").glob("*.orc"))
    jvm = spark._jvm.org.apache
    options = jvm.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm.orc.OrcFile.createReader(jvm.hadoop.fs.Path(str(part_file)), options)
    encodings = reader.rows().readStripeFooter(reader.getStripes()[0]).getColumnsList()
    assert encodings[len(encodings) - 1].getKind().name() == "DIRECT_V2"
    assert (
        orc.ORCFile(part_file).nstripes > 1
        and orc.ORCFile(part_file).row_index_stride == 1_000
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    partition_counts_df = (
        TokenStore(session, store.path)
        .read()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.count() > 2 and sum(
        values(partition_counts_df, "count")
    ) == len(texts)


def test_lookup_skips_rows_using_statistics_and_bloom_filters(store, texts):
    assert_same_rows(
        store.documents([10, 11, 3_000]).collect(),
        [expected_rows(texts)[i] for i in (5, 1_500)],
    )
    assert 0 < scanned_rows(store._rows().where("doc_id = 10")) <= 1_000
    assert scanned_rows(store._rows().where("doc_id = 11")) == 0


def test_token_range_returns_overlapping_documents(store, texts):
    rows = expected_rows(texts)
    assert_same_rows(
        store.token_range(rows[7][1] + 1, rows[9][1] + 1).collect(), rows[7:10]
    )
    assert (
        store.token_range(10**9, 10**10).collect()
        == store.token_range(5, 5).collect()
        == []
    )


def test_stores_edge_case_and_long_texts_without_truncation(spark, tokenizer, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(2), 200_000), "z" * 20_000]
    store = TokenStore.write(
        numbered_documents(spark, texts), str(tmp_path / "store"), tokenizer
    )
    assert_same_rows(store.read().collect(), expected_rows(dict(enumerate(texts))))


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(
    spark, tokenizer, tmp_path
):
    docs_df = documents(spark, [(5, "a")] * 30 + [(None, "b c"), (-1, None)])
    store = TokenStore.write(docs_df, str(tmp_path / "store"), tokenizer)
    expected = [(None, 0, 3), (-1, 3, 1), *((5, start, 2) for start in range(4, 64, 2))]
    assert_same_rows(store.read().drop("token_ids").collect(), expected)
    assert store.shards().count() > 1


def test_shard_count_scales_with_document_count_beyond_shuffle_partitions(
    spark, monkeypatch, tokenizer, tmp_path
):
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_SHARD", 10)
    texts = [f"text {i}" for i in range(70)]
    store = TokenStore.write(
        numbered_documents(spark, texts), str(tmp_path / "store"), tokenizer
    )
    assert (
        store.shards().count()
        == 7
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert_same_rows(store.read().collect(), expected_rows(dict(enumerate(texts))))


def test_write_accepts_empty_input_and_rejects_existing_directory(
    spark, tokenizer, tmp_path
):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path / "store"), tokenizer)
        .read()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer)


def test_whitespace_encoding_tokenizer_encodes_full_texts_and_rejects_by_word():
    path = vocabulary_path("byte_bpe_50k.json")
    actual = (
        DocumentTokenizer.from_file(path, 2)
        .encode(pa.array(EDGE_CASE_TEXTS[1:]))
        .to_pylist()
    )
    assert actual == [
        tokenize_document(text, path.name) for text in EDGE_CASE_TEXTS[1:]
    ]
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer.from_file(path, 2, by_word=True)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, tokenizer, texts):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    for text in list(texts.values())[:5]:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            tokenize_document(text)
        ]
