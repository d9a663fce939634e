"""Queries that run each operator on a full table in a data directory and summarize the output as metrics and digests."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from tabselect.llm import byte_bpe
from tabselect.llm.adaptive_search import AdaptiveIndex
from tabselect.llm.capture_index import write_capture_index
from tabselect.llm.inputs import read_documents
from tabselect.llm.mixing import MixConfig, prose_quality, word_count
from tabselect.llm.near_duplicates import NearDuplicateDetector
from tabselect.llm.pii import PiiModel
from tabselect.llm.pii_kinds import RULE_BASED_ENTITY_TYPES
from tabselect.llm.pivot_search import PivotIndex
from tabselect.llm.quality import fit_quality
from tabselect.llm.token_store import TokenStore
from tabselect.llm.tokenizing import DocumentTokenizer
from tabselect.llm.toxicity import ToxicityModel, fit_toxicity
from tabselect.llm.vocabularies import read_ranks, vocabulary_path
from tabselect.llm.warc import read_archives, write_archives
from tabselect.queries.inputs import read_table
from tabselect.sources.scratch import materialize, scratch_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5

_END_OF_DOCUMENT = 2
_QUANTISATION_STEPS = 1024


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _is_held_out_for_toxicity() -> Column:
    return _in_fold(1, 3)


def _select_predictions(
    scored_docs: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int")
    output_cols = (
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    )
    return scored_docs.select("doc_id", *output_cols)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split, two thirds of the labels in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out_for_toxicity())
    return fit_toxicity(read_documents(spark, data_dir), labels)


def load_byte_pair_codec() -> byte_bpe.BytePairCodec:
    return byte_bpe.BytePairCodec(read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each one's offset, token count and checksum."""

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.values.to_numpy().astype("<u4")
        offsets = token_ids.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    tokenizer = DocumentTokenizer.from_file(
        vocabulary_path("word_bpe_49k.json"), _END_OF_DOCUMENT, by_word=True
    )
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "tokens"),
        tokenizer,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours of every 100th embedding by quantised inner product, excluding self-matches."""

    def quantise(value: Column) -> Column:
        return when(
            F.abs(value) < float("inf"),
            floor(_QUANTISATION_STEPS * value.cast("double")),
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantise)
    )
    return PivotIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS parts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.parts, c.parts)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored_docs = fit_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return _select_predictions(
        scored_docs, "toxicity", _is_held_out_for_toxicity(), TOXICITY_THRESHOLD
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded bytes."""
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir),
        load_byte_pair_codec(),
        packed=True,
        decode_again=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus a list of all its spans."""

    def filter_by_type(*names: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    docs = read_documents(spark, data_dir)
    rule_based_types = [entity.name for entity in RULE_BASED_ENTITY_TYPES]
    annotated_docs = PiiModel.fit(docs).find(docs)
    return annotated_docs.select(
        "doc_id",
        *(
            size(filter_by_type(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_types
        ),
        sha2(format_spans(filter_by_type(*rule_based_types)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _select_predictions(
        model.score(docs), "quality", held_out, QUALITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return NearDuplicateDetector(shingle_words=2).groups(
        read_documents(spark, data_dir)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record from the merged capture index."""
    archive_dir = scratch_path(spark, "crawl")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = write_capture_index(
        read_archives(spark, archive_dir, payloads=False), scratch_path(spark, "index")
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "capture_no", "position")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding by inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return (
        AdaptiveIndex.build(vectors)
        .calibrated(k=20)
        .search(vectors.where("vec_id % 20 = 0"), k=20)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with the size and target of its source."""
    docs = read_documents(spark, data_dir)
    metric_cols = word_count().alias("words"), prose_quality().alias("quality")
    doc_metrics = materialize(docs.select("doc_id", "source", *metric_cols))
    allocations = MixConfig(
        SOURCE_WEIGHTS, MIX_BUDGET, size="words", quality="quality"
    ).allot(doc_metrics)
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )
