"""Shared helpers for streaming jobs: sources, output layout and query startup.

Each job stores its progress in ``checkpoint`` and its results in ``result``, both under its output folder.
Restarting with the same folder resumes the job. No job uses a watermark, so late rows are never dropped.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabselect.sources import files

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SMALL_STATE_PARTITIONS = 4


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a stream. A folder must already contain a file to infer the schema from."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, path):
        return reader.parquet(path)
    # The streaming file source accepts a single file only as a glob pattern.
    folder, name = posixpath.split(path)
    return reader.parquet(files.join(folder, f"{{{name}}}"))


def result_folder(output: str) -> str:
    """Return the result path under a job's output folder."""
    return files.join(output, "result")


def checkpoint_folder(output: str) -> str:
    """Return the checkpoint path under a job's output folder."""
    return files.join(output, "checkpoint")


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"), or else processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_folder(output))
        .trigger(**trigger)
        .start()
    )


def append_writer(df: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that appends each row to the Parquet result table exactly once."""
    return df.writeStream.format("parquet").option("path", result_folder(output))


def publish_writer(
    totals: DataFrame, mode: str, publish: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``publish`` with the running totals after each micro-batch.

    In ``update`` mode, only changed rows are passed. The totals are absolute values rather than deltas,
    so replaying a micro-batch is idempotent.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            publish(batch_df)
        finally:
            batch_df.unpersist()

    return totals.writeStream.outputMode(mode).foreachBatch(publish_batch)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A query copies the config at startup, so it can then be restored."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_large_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for queries started in this context so state can exceed the heap, unless a provider is set."""
    return _override_conf(spark, _STATE_STORE, spark.conf.get(_STATE_STORE, _ROCKSDB))


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Limit the number of state partitions for queries started in this context.

    Each partition writes files in every micro-batch, even when empty.
    """
    return _override_conf(
        spark, "spark.sql.shuffle.partitions", str(_SMALL_STATE_PARTITIONS)
    )


def deduplicate_within_chunks(
    df: DataFrame, key: str, newest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, keeping the row that sorts highest by the ``newest`` columns.

    Stateful operators shuffle every row to the task that owns its key. Map-side deduplication reduces skew
    from hot keys, and drops only rows that the operator would discard anyway.
    """
    sort_keys = [(name, "descending") for name in (key, *newest)]

    def deduplicate(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            sorted_chunk = chunk.sort_by(sort_keys)
            _, first_indices = np.unique(
                sorted_chunk[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield sorted_chunk.take(first_indices)

    return df.mapInArrow(deduplicate, df.schema)
