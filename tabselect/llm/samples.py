"""Bounded samples for fitting models and indexes. Sampling is deterministic by id and independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabselect.functions.columns import column
from tabselect.functions.draws import uniform
from tabselect.llm.batches import normalized_text
from tabselect.operators.joins import lookup_join
from tabselect.sources.scratch import materialize

_OVERSAMPLE_ROWS = 200


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, seed: str
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``total_rows`` rows in ``df``, taking the lowest seeded hashes of ``id``.

    Rows with high hash values are filtered out during the scan, so the final sort handles little more than the sample.
    """
    if total_rows <= max_rows:
        return df
    id_hash = uniform(lit(seed), col("id"))
    return (
        df.where(id_hash < (1.2 * max_rows + _OVERSAMPLE_ROWS) / total_rows)
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``id``, ``text`` and a binary ``label``.

    Rows with a null id or a label other than 0 or 1 are dropped. Rows are deduplicated by id, taking the maximum
    label and the lexicographically greatest text.
    """
    texts = docs.select(column(key).alias("id"), normalized_text(text).alias("text"))
    doc_labels = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    doc_labels = materialize(doc_labels.join(texts.select("id").distinct(), "id"))
    sample = lookup_join(
        texts,
        bounded_sample(doc_labels, doc_labels.count(), max_rows, "training"),
        "id",
        "inner",
    )
    return sample.groupBy("id", "label").agg(F.max("text").alias("text"))
