"""Build an index of archived captures, ordered by URL key and time, with an external merge sort.

Each task sorts its captures into runs and splits them at shared shard boundaries. The segments between two
boundaries are shuffled intact, still sorted, to one task, which merges them into a shard with a loser tree.
Boundaries are full sort keys, so a URL with very many captures can span multiple shards.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tabselect.functions.draws import uniform
from tabselect.llm.batches import lengths_to_offsets, equal_key_slices
from tabselect.operators.ordering import running_totals
from tabselect.sources.scratch import materialize, scratch_scope
from tabselect.sources.shipping import ship_library
from tabselect.sources.tables import write_parquet

# Limits the size of the boundary list, which is collected to the driver and broadcast.
MAX_SHARDS = 200_000

_CAPTURE_COLUMNS = "page_id url fetched_at record_type payload_digest payload_bytes refers_to archive offset length"
_SAMPLES_PER_SHARD = 64
# Skips the scheme, user info and a leading "www", then captures the host, non-default port, path and query.
_URL = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www[0-9]*\.)?"
    r"([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style URL key: ``https://www.Example.org/a/?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``."""
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(F.split(host, r"\.")), ","),
        port,
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(F.split(query, "&")), "&"))
        ),
    )


def merge_order(sorted_runs: Sequence[Sequence]) -> Iterator[int]:
    """Yield indices into the concatenated runs in key order, using a k-way merge.

    Each internal node of the tournament tree stores the loser of its comparison. When the winning run advances,
    only the path from its leaf to the root is replayed: one comparison per level. Earlier runs win ties.
    """
    n_runs = len(sorted_runs)
    offsets = lengths_to_offsets([len(run) for run in sorted_runs]).tolist()

    def make_entry(run: int, cursor: int) -> tuple:
        is_exhausted = cursor == len(sorted_runs[run])
        return (
            is_exhausted,
            None if is_exhausted else sorted_runs[run][cursor],
            run,
            cursor,
        )

    winners = [None] * n_runs + [make_entry(run, 0) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else None
    for _ in range(int(offsets[-1])):
        _, _, run, cursor = winner
        yield offsets[run] + cursor
        winner = make_entry(run, cursor + 1)
        node = (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def write_capture_index(
    captures: DataFrame, path: str, rows_per_shard: int = 200_000
) -> DataFrame:
    """Merge the rows of ``read_archives``, from any number of crawls, into a new Parquet table and return it.

    In file name order, rows are sorted by ``url_key``, fetch time, page id, archive and offset, nulls first.
    ``position`` numbers all captures from 0, and ``capture_no`` numbers them from 1 within each URL key. Duplicate
    rows are preserved and numbered consecutively. Empty input produces an empty index.
    """
    spark = captures.sparkSession
    ship_library(spark)
    with scratch_scope():
        keyed = captures.select(
            url_key(col("url")).alias("url_key"), *_CAPTURE_COLUMNS.split()
        )
        keyed = materialize(keyed.withColumn("sort_key", _sort_key()))
        n_rows = keyed.count()
        n_shards = min(
            max(
                math.ceil(n_rows / rows_per_shard),
                spark.sparkContext.defaultParallelism,
            ),
            MAX_SHARDS,
        )
        boundaries = _sample_shard_boundaries(keyed, n_rows, n_shards)
        boundaries_bc = spark.sparkContext.broadcast(boundaries)

        segment_schema = StructType.fromDDL(
            "shard int, size long, continuing long"
        ).add("captures", ArrayType(keyed.schema))
        sorted_runs = keyed.sortWithinPartitions("sort_key")
        segments = materialize(
            sorted_runs.mapInArrow(
                lambda runs: (
                    _split_sorted_run(run, boundaries_bc.value) for run in runs
                ),
                segment_schema,
            )
        )
        offsets_bc = spark.sparkContext.broadcast(
            _compute_shard_offsets(segments, boundaries)
        )

        index_schema = (
            keyed.drop("sort_key")
            .schema.add("position", "long")
            .add("capture_no", "long")
        )
        sharded = segments.repartitionById(len(boundaries) + 1, "shard")
        return write_parquet(
            sharded.mapInArrow(
                lambda batches: _merge_sorted_runs(batches, offsets_bc.value),
                index_schema,
            ),
            path,
        )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures with the same URL key as ``url``, oldest first. Row groups of other keys are pruned."""
    key = index.sparkSession.range(1).select(url_key(lit(url))).first()[0]
    return index.where(col("url_key") == key).orderBy("position")


def _sort_key() -> Column:
    def to_sortable_hex(number: Column) -> Column:
        """Encode a signed integer as an order-preserving hex string."""
        return coalesce(
            lpad(F.hex(number.cast("long").bitwiseXOR(-(1 << 63))), 16, "0"), lit("")
        )

    time = to_sortable_hex(unix_micros("fetched_at"))
    page = to_sortable_hex(col("page_id"))
    return concat_ws(
        " ",
        "url_key",
        time,
        page,
        coalesce("archive", lit("")),
        to_sortable_hex(col("offset")),
    )


def _extract_url_key(sort_key: str) -> str:
    return sort_key.partition(" ")[0]


def _sample_shard_boundaries(keyed: DataFrame, n_rows: int, n_shards: int) -> list[str]:
    """Return the start key of every shard except the first, using quantiles of a sample ranked in Spark."""
    sample = (
        keyed.where(uniform(col("sort_key")) * n_rows < n_shards * _SAMPLES_PER_SHARD)
        .groupBy("sort_key")
        .count()
    )
    ranked = running_totals(
        sample, [], [asc("sort_key")], ["count"], 2 * n_shards * _SAMPLES_PER_SHARD
    )
    shard = floor((col("running_count") - col("count")) * n_shards / col("total_count"))
    start_keys = (
        ranked.groupBy(shard.alias("shard"))
        .agg(F.min("sort_key").alias("first"))
        .where("shard > 0")
    )
    return sorted(row.first for row in start_keys.collect())


def _split_sorted_run(run: pa.RecordBatch, boundaries: list[str]) -> pa.RecordBatch:
    """Split a sorted run by shard, counting each segment's captures whose URL key continues in the next shard."""
    keys = run["sort_key"].to_numpy(zero_copy_only=False)
    row_shards = np.searchsorted(np.array(boundaries, object), keys, "right")
    shards, sizes, carryover_counts = [], [], []
    for segment in equal_key_slices(row_shards):
        shard = row_shards[segment.start]
        is_last = shard == len(boundaries)
        split = (
            segment.stop
            if is_last
            else bisect_left(
                keys, _extract_url_key(boundaries[shard]), segment.start, segment.stop
            )
        )
        shards.append(shard)
        sizes.append(segment.stop - segment.start)
        carryover_counts.append(segment.stop - split)
    columns = [
        pa.array(shards, pa.int32()),
        pa.array(sizes, pa.int64()),
        pa.array(carryover_counts, pa.int64()),
    ]
    columns.append(
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), run.to_struct_array())
    )
    return pa.record_batch(columns, ["shard", "size", "continuing", "captures"])


def _compute_shard_offsets(
    segments: DataFrame, boundaries: list[str]
) -> list[tuple[int, int]]:
    """Count the captures that precede each shard, both overall and for the shard's first URL key."""
    shard_totals = {
        shard: totals
        for shard, *totals in segments.groupBy("shard")
        .sum("size", "continuing")
        .collect()
    }
    offsets = [(0, 0)]
    for shard, boundary in enumerate(boundaries):
        (row_offset, url_offset), (size, carryover) = offsets[-1], shard_totals[shard]
        spans_shard = shard > 0 and _extract_url_key(
            boundaries[shard - 1]
        ) == _extract_url_key(boundary)
        offsets.append(
            (row_offset + size, carryover + (url_offset if spans_shard else 0))
        )
    return offsets


def _merge_sorted_runs(
    batches: Iterator[pa.RecordBatch], offsets: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    segments = pa.Table.from_batches(batches)
    row_offset, url_offset = offsets[segments["shard"][0].as_py()]
    captures = pa.Table.from_struct_array(
        segments["captures"].combine_chunks().flatten()
    )
    keys = captures["sort_key"].to_numpy().tolist()
    bounds = lengths_to_offsets(segments["size"].to_numpy())
    order = np.fromiter(
        merge_order([keys[start:stop] for start, stop in zip(bounds, bounds[1:])]),
        np.int64,
    )
    merged = captures.drop_columns("sort_key").take(order)

    urls = merged["url_key"].to_numpy()
    row_idx = np.arange(len(merged))
    url_starts = np.concatenate(
        [[-url_offset], np.where(urls[1:] != urls[:-1], row_idx[1:], -url_offset)]
    )
    capture_no = row_idx - np.maximum.accumulate(url_starts) + 1
    numbered = merged.append_column("position", [row_offset + row_idx]).append_column(
        "capture_no", [capture_no]
    )
    yield from numbered.to_batches()
