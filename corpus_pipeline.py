"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output, and the data directory. Its result is written to Parquet
and read back, so losing an executor recomputes at most part of one stage. Null text is scored and encoded as an
empty string, and is never treated as a duplicate. Extra columns pass through, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tabselect.llm import byte_bpe
from tabselect.llm.inputs import read_documents
from tabselect.llm.mixing import MixConfig
from tabselect.llm.near_duplicates import NearDuplicateDetector
from tabselect.llm.pii import PiiModel
from tabselect.llm.queries import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    load_byte_pair_codec,
    fit_toxicity_model,
)
from tabselect.sources import files
from tabselect.sources.scratch import scratch_path, scratch_scope
from tabselect.sources.tables import write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, using a grammar-based model fitted on the labels in ``data_dir``."""
    return fit_toxicity_model(spark, data_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping one row per group (the smallest id)."""
    return NearDuplicateDetector().drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``."""
    return (
        PiiModel.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its share of the word budget."""
    return MixConfig(SOURCE_WEIGHTS, MIX_BUDGET).take(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the encoding round-trips losslessly."""
    encoded_df = byte_bpe.encode(docs, load_byte_pair_codec(), decode_again=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.withColumn("is_lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``; return the result written to ``output`` or scratch storage."""
    output = output or scratch_path(spark, "corpus")
    files.require_absent(spark, output)
    docs = read_documents(spark, data_dir)
    with scratch_scope():
        paths = [*(scratch_path(spark, name) for name, _ in STAGES[:-1]), output]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with scratch_scope():
                docs = write_parquet(stage(spark, docs, data_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.input,
        args.output,
    )


if __name__ == "__main__":
    main()
