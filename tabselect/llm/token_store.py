"""Store a tokenized corpus in ORC files, sorted by ascending document id.

``tokens/`` has one file per shard and one row per document. ORC stores a list column as two run-length encoded
integer streams: lengths and values. Stripes are read in parallel. Within a stripe, the row index and a Bloom
filter on ``doc_id`` let a lookup skip row groups that cannot contain the requested documents.
``shards/`` is written last and has one row per shard with its global token offset.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tabselect.functions.columns import column
from tabselect.llm.batches import (
    lengths_to_offsets,
    prepare_workers,
    slices_by_bytes,
    normalized_text,
)
from tabselect.llm.tokenizing import DocumentTokenizer
from tabselect.sources import files
from tabselect.sources.tables import read_parquet, write_parquet

# Limits the size of the shard table, which is summed in a single task and broadcast.
MAX_SHARDS = 1_000_000
# About 1 GB of web text: the amount one task sorts, and that must be re-encoded if its executor is lost.
DOCUMENTS_PER_SHARD = 250_000

# Larger batches have a lower proportion of distinct words, so they need fewer lookups overall.
_ENCODE_BATCH_BYTES = 16 << 20
_TOKEN_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, token_ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of read parallelism, and row groups are the unit of data skipping."""

    stripe_bytes: int = 32 << 20
    rows_per_group: int = 1_000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
            # Each row is a whole document, so a stripe fills up after far fewer rows than ORC expects.
            "orc.rows.between.memory.checks": 100,
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of tokenized documents.

    Document reads return ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``token_ids``.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: DocumentTokenizer,
        key: str = "doc_id",
        text: str = "text",
        shards: int | None = None,
        layout: OrcLayout = OrcLayout(),
    ) -> "TokenStore":
        """Tokenize all documents and write them to a new directory as ``shards`` files.

        The default is one shard per ``DOCUMENTS_PER_SHARD`` documents, and at least one per shuffle partition.
        Texts are shuffled once to range-partition them by id; token ids are never shuffled. A null or empty text
        produces only the end token. Rows with a null id sort first. Rows with duplicate ids are all stored,
        ordered by text hash. An empty DataFrame produces an empty store.
        """
        spark = docs.sparkSession
        files.require_absent(spark, path)
        shards = shards or _choose_shard_count(docs)
        if shards > MAX_SHARDS:
            raise ValueError(f"a store has at most {MAX_SHARDS} shards")
        prepare_workers(spark)
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

        texts = docs.select(
            column(key).cast("long").alias("doc_id"),
            normalized_text(text).alias("text"),
        )
        # Use the input partition id as the last range key so that even identical rows can be split across shards.
        texts = texts.withColumns(
            {"digest": xxhash64("text"), "origin": spark_partition_id()}
        )
        sort_keys = ["doc_id", "digest"]
        sorted_df = texts.repartitionByRange(
            shards, *sort_keys, "origin"
        ).sortWithinPartitions(*sort_keys)
        rows = sorted_df.select("doc_id", "text").mapInArrow(
            lambda batches: _encode_shard(batches, tokenizer_bc.value), _TOKEN_SCHEMA
        )
        rows.write.options(**layout.options()).orc(files.join(path, "tokens"))

        store = cls(spark, path)
        shard_sizes = (
            store._rows()
            .groupBy("shard")
            .agg(count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        write_parquet(
            shard_sizes.withColumn("start", start_offset), files.join(path, "shards")
        )
        return store

    def shards(self) -> DataFrame:
        """Return ``shard``, ``n_docs``, ``n_tokens`` and ``start`` for each non-empty shard."""
        return read_parquet(self.spark, files.join(self.path, "shards"))

    def read(self) -> DataFrame:
        """Read all documents. Predicates on ``doc_id`` are pushed down to the ORC statistics and Bloom filters."""
        return self._placed(self._rows())

    def documents(self, ids: Sequence[int]) -> DataFrame:
        """Read the documents with the given ids, scanning only the row groups that may contain them."""
        return self.read().where(col("doc_id").isin(list(ids)))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Read the documents that overlap the global token range ``[start, stop)``, scanning only their shards."""
        overlaps = greatest("start", lit(start)) < least(
            col("start") + col("n_tokens"), lit(stop)
        )
        first_shard, last_shard = (
            self.shards().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        return self._placed(
            self._rows().where(col("shard").between(first_shard, last_shard))
        ).where(overlaps)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).orc(
            files.escape_glob(files.join(self.path, "tokens"))
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        joined_df = rows.join(
            broadcast(self.shards().select("shard", "start")), "shard"
        )
        return joined_df.select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )


def _choose_shard_count(docs: DataFrame) -> int:
    min_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(math.ceil(docs.count() / DOCUMENTS_PER_SHARD), min_shards), MAX_SHARDS
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer
) -> Iterator[pa.RecordBatch]:
    shard_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    next_offset = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["text"], _ENCODE_BATCH_BYTES)
    ):
        token_ids = tokenizer.encode(docs["text"])
        lengths = token_ids.value_lengths().cast(pa.int64())
        offsets = next_offset + lengths_to_offsets(lengths.to_numpy())
        next_offset = offsets[-1]
        columns = [
            pa.repeat(shard_id, len(docs)),
            docs["doc_id"],
            pa.array(offsets[:-1]),
            lengths,
            token_ids,
        ]
        yield pa.record_batch(
            columns, ["shard", "doc_id", "offset", "n_tokens", "token_ids"]
        )
