"""Track daily class balance over a stream with late, duplicate and corrected reports."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabselect.functions.columns import column
from tabselect.functions.times import epoch_micros
from tabselect.operators.cleaning import encode_label
from tabselect.operators.sampling import balance_ratios
from tabselect.sources import files
from tabselect.sources.results import publish
from tabselect.sources.shipping import ship_library
from tabselect.streaming import runtime

STATE_BUCKETS = 256

# Ranges of 2**8 consecutive keys share a bucket, so that a batch of new records touches few buckets.
_RUN_BITS = 8
_BUCKETS_FILE = "_state_buckets.json"
_NULL_DAY = -(2**31)
_REPORT_DTYPE = np.dtype(
    [
        ("record", "<i8"),
        ("sent", "<i8"),
        ("message", "<i8"),
        ("day", "<i4"),
        ("positive", "i1"),
    ]
)


def track_daily_balance(
    messages: DataFrame,
    output: str,
    *,
    label: str,
    day: str,
    record_key: str,
    message_key: str,
    sent_at: str,
    interval: str | None = None,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Publish ``positives``, ``negatives`` and their ratios per ``day`` as CSV after each micro-batch.

    Messages are deduplicated by ``record_key``, keeping the latest ``sent_at`` and breaking ties by the
    highest ``message_key``. Both keys must be integers.

    The state holds the latest reports in ``buckets`` arrays, at 29 bytes per record. A micro-batch makes one Python
    call per affected bucket, regardless of key distribution. Allow one bucket per 50,000 records expected over the
    job's lifetime. Like the number of shuffle partitions, the bucket count is fixed on the first run.
    """
    buckets = _load_or_init_bucket_count(messages.sparkSession, output, buckets)
    reports = encode_label(messages, label).select(
        column(record_key).cast("bigint").alias("record"),
        epoch_micros(messages, sent_at).alias("sent"),
        column(message_key).cast("bigint").alias("message"),
        coalesce(unix_date(column(day)), lit(_NULL_DAY)).alias("day"),
        column(label).alias("positive"),
    )
    deltas = _compute_count_deltas(
        runtime.deduplicate_within_chunks(
            reports, "record", newest=["sent", "message"]
        ),
        buckets,
    )
    totals = deltas.groupBy("day").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )

    def publish_daily_balance(counts: DataFrame) -> None:
        date = date_from_unix_date(nullif("day", lit(_NULL_DAY))).alias(day)
        daily_counts = counts.where("positives + negatives > 0").select(
            date, "positives", "negatives"
        )
        publish(
            balance_ratios(daily_counts), runtime.result_folder(output), [column(day)]
        )

    with runtime.use_large_state_store(messages.sparkSession):
        return runtime.start(
            runtime.publish_writer(totals, "complete", publish_daily_balance),
            output,
            interval,
        )


def _load_or_init_bucket_count(spark: SparkSession, output: str, buckets: int) -> int:
    path = files.join(output, _BUCKETS_FILE)
    if not files.exists(spark, path):
        if files.exists(spark, runtime.checkpoint_folder(output)):
            raise ValueError(
                f"{output} holds state in an unknown number of buckets; choose another output"
            )
        files.write_json(spark, path, buckets)
    return files.read_json(spark, path)


def _latest_per_record(*reports: np.ndarray) -> np.ndarray:
    merged = np.concatenate(reports)
    merged = merged[np.lexsort((merged["message"], merged["sent"], merged["record"]))]
    return merged[np.append(merged["record"][1:] != merged["record"][:-1], True)]


def _compute_count_deltas(reports: DataFrame, buckets: int) -> DataFrame:
    """Emit count deltas by day and class: +1 for a record's new latest report and -1 for the one it supersedes."""
    ship_library(reports.sparkSession)

    def update_bucket(
        _bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        existing = np.frombuffer(state.get[0] if state.exists else b"", _REPORT_DTYPE)
        incoming = existing[:0]
        for chunk in chunks:
            incoming = _latest_per_record(
                incoming,
                np.rec.fromarrays(
                    [chunk[name].to_numpy() for name in _REPORT_DTYPE.names],
                    _REPORT_DTYPE,
                ),
            )
        is_matched = np.isin(existing["record"], incoming["record"])
        previous = existing[is_matched]
        latest = _latest_per_record(previous, incoming)
        state.update((existing[~is_matched].tobytes() + latest.tobytes(),))

        # If a record's latest report is unchanged, its addition and retraction cancel out.
        changelog = np.concatenate([latest, previous])
        signs = np.repeat([1, -1], [len(latest), len(previous)])
        days, day_indices = np.unique(changelog["day"], return_inverse=True)
        deltas = np.zeros((len(days), 2), np.int64)
        np.add.at(deltas, (day_indices, changelog["positive"]), signs)
        changed = deltas.any(axis=1)
        yield pd.DataFrame(
            {
                "day": days[changed],
                "positives": deltas[changed, 1],
                "negatives": deltas[changed, 0],
            }
        )

    bucketed = reports.withColumn(
        "bucket", pmod(xxhash64(shiftright("record", _RUN_BITS)), lit(buckets))
    )
    return bucketed.groupBy("bucket").applyInPandasWithState(
        update_bucket,
        outputStructType="day int, positives bigint, negatives bigint",
        stateStructType="reports binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
