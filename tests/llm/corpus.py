"""Small test corpora. All texts, names, numbers and credentials in this folder are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabselect.sources.tables import create_small_table

SYLLABLES = "ba do fe gi ku la mo ne pi ra so vu xe zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 12 o'clock;  we'll   go\n\n\nnow  ",
    "naïve Straße ΟΔΟΣ İstanbul é ́ 日本語 👩‍👩‍👧",
    "no break spaces\x1c\x85﻿\x00 end",
    "<|endoftext|> is plain text",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_NAMES = """id key label root shard size copies group digest fingerprint vector centre distance floor hits
    score rank quality toxicity statistics token_ids n_tokens decoded pii_spans kept _salt _id _group _row""".split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def random_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        random_word(rng) + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    )


def numbered_documents(spark: SparkSession, texts: list) -> DataFrame:
    return documents(spark, list(enumerate(texts)))
