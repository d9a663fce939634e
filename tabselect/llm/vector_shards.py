"""Sharded vector storage and query routing shared by both vector indexes.

Vectors are sorted by nearest centroid and distance to it, then range-partitioned into shards of similar size, so a
large cluster spans many shards. A *cell* is the subset of one cluster stored in one shard. Only the centroids and
the cell directory are broadcast, and both are bounded in size. Queries stay distributed: each is routed to the
shards whose cells it probes, where a single task loads the shard and processes the queries in batches.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from tabselect.functions.columns import column
from tabselect.llm.batches import lengths_to_offsets, equal_key_slices
from tabselect.llm.samples import bounded_sample
from tabselect.llm.shortlists import TopKAccumulator, Vectors, squared_distances
from tabselect.sources import files
from tabselect.sources.scratch import materialize, scratch_path, scratch_scope
from tabselect.sources.shipping import ship_library
from tabselect.sources.tables import read_parquet, write_parquet

MAX_CENTROIDS = 4_096
MAX_SHARDS = 200_000

_DIRECTORY_FILE = "directory.npz"
_ELEMENTS_PER_BATCH = 1 << 21
_QUERIES_PER_BATCH = 2_048
_MIN_SHARD_ROWS = 500
_K_MEANS_ITERATIONS = 8

# Scans one cell and updates the top-k results of the queries at the given indices.
CellScan = Callable[[TopKAccumulator, np.ndarray], None]


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing. Fits ``centres`` centroids (default: sqrt of the vector count) on at most ``sample_rows`` rows."""

    centres: int | None = None
    sample_rows: int = 30_000
    shard_bytes: int = 32 << 20


@dataclass(frozen=True)
class CellDirectory:
    """Centroids and per-cell metadata: shard, centroid, size, min/max distance to the centroid and max vector norm."""

    centres: np.ndarray
    shard: np.ndarray
    centre: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


class SearchStrategy(Protocol):
    """Routing and scanning logic for one search pass."""

    def route(
        self, directory: CellDirectory, queries: Vectors, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-cell mask of cells to probe. New hits must reach the query's entry in ``min_scores``."""

    def prepare(self, centroid: np.ndarray, cell: Vectors) -> CellScan:
        """Prepare a cell for scanning. Called once per cell in a task and reused across query batches."""


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and ``vector`` for searchable rows, with vector elements cast to long or double.

    A valid row has an id and a non-empty vector with no nulls and a finite squared norm (below 2^62 for integer
    vectors). Rows are deduplicated by id, keeping the greatest vector in sort order.
    """
    is_integral = isinstance(
        df.select(column(vector_col)).schema[0].dataType.elementType, IntegralType
    )
    element_type, limit = ("long", 2.0**62) if is_integral else ("double", math.inf)
    rows = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    valid_df = rows.where(
        col("id").isNotNull() & (F.size("vector") > 0) & (_squared_norm() < limit)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def count_closer_vectors(similarity: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each query and vector group, return the total size of the groups that are closer to the query."""
    order = np.argsort(-similarity, axis=1, kind="stable")
    closer_counts = np.empty(similarity.shape, np.int64)
    np.put_along_axis(
        closer_counts, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
    )
    return closer_counts


@dataclass(frozen=True)
class VectorShards:
    """A sharded vector index. ``rows`` has columns ``shard``, ``centre``, ``distance``, ``id`` and ``vector``."""

    rows: DataFrame
    directory: CellDirectory

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexLayout, path: str | None = None
    ) -> "VectorShards":
        """Build an index from ``filter_valid_vectors`` output in a new directory (scratch storage by default).

        Only vectors with the most common dimension are indexed. Ties go to the larger dimension.
        """
        spark = vectors.sparkSession
        ship_library(spark)
        path = path or scratch_path(spark, "vectors")
        files.require_absent(spark, path)
        with scratch_scope():
            vectors = materialize(vectors)
            dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
            num_vectors, dimensions = dimension_counts.agg(
                F.max(struct("count", "length"))
            ).first()[0] or (0, 1)
            vectors = vectors.where(F.size("vector") == dimensions)
            sample = (
                bounded_sample(vectors, num_vectors, layout.sample_rows, "centres")
                .toArrow()
                .sort_by("id")
            )
            num_centroids = min(
                layout.centres or math.ceil(math.sqrt(num_vectors)), MAX_CENTROIDS
            )
            centroids = _fit_k_means(
                Vectors.of(sample, dimensions).reals, num_centroids
            )
            centroids_bc = spark.sparkContext.broadcast(centroids)

            def assign_centroids(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    points = Vectors.of(batch, dimensions).reals
                    nearest = _nearest_centroids(points, centroids_bc.value)
                    distance = np.linalg.norm(
                        points - centroids_bc.value[nearest], axis=1
                    )
                    yield batch.append_column(
                        "centre", nearest.astype(np.int32)
                    ).append_column("distance", distance)

            parallelism = min(
                spark.sparkContext.defaultParallelism, num_vectors // _MIN_SHARD_ROWS
            )
            num_shards = min(
                max(
                    math.ceil(8 * num_vectors * dimensions / layout.shard_bytes),
                    parallelism,
                    1,
                ),
                MAX_SHARDS,
            )
            assigned_df = materialize(
                vectors.mapInArrow(
                    assign_centroids,
                    f"{vectors.schema.toDDL()}, centre int, distance double",
                )
            )
            sort_cols = ["centre", "distance", "id"]
            partitioned_df = assigned_df.repartitionByRange(
                num_shards, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            rows = write_parquet(
                partitioned_df.withColumn("shard", spark_partition_id()),
                files.join(path, "rows"),
            )
        directory = _build_cell_directory(rows, centroids)
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(directory))
        files.write_bytes(spark, files.join(path, _DIRECTORY_FILE), buffer.getvalue())
        return cls(rows, directory)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorShards":
        ship_library(spark)
        arrays = np.load(
            io.BytesIO(files.read_bytes(spark, files.join(path, _DIRECTORY_FILE)))
        )
        return cls(
            read_parquet(spark, files.join(path, "rows")), CellDirectory(**arrays)
        )

    @property
    def size(self) -> int:
        return int(self.directory.size.sum())

    def search(
        self,
        queries: DataFrame,
        strategies: list[SearchStrategy],
        k: int,
        exclude_own: bool,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``id`` and ``score``.

        ``queries`` must come from ``filter_valid_vectors``. Each strategy runs as one pass, starting from the score
        thresholds reached by earlier passes.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        element_type = self.rows.schema["vector"].dataType.elementType.simpleString()
        if queries.schema["vector"].dataType.elementType.simpleString() != element_type:
            raise ValueError(
                "queries and index must both hold integers, or both hold floating-point numbers"
            )
        hits_type = f"array<struct<cost: {element_type}, id: bigint>>"
        valid_queries = queries.where(
            F.size("vector") == self.directory.centres.shape[1]
        )
        state = valid_queries.withColumn("hits", array().cast(hits_type))
        for strategy in strategies:
            state = materialize(state)
            new_hits = self._probe(state, strategy, k, exclude_own, hits_type)
            new_hits = new_hits.groupBy("id").agg(
                flatten(collect_list("hits")).alias("found")
            )
            merged = array_union("hits", coalesce(_top_k(col("found"), k), col("hits")))
            state = state.join(new_hits, "id", "left").select(
                "id", "vector", _top_k(merged, k).alias("hits")
            )
        ranked = state.select(
            col("id").alias("query_id"), posexplode("hits").alias("place", "hit")
        )
        return ranked.selectExpr(
            "query_id", "place + 1 AS rank", "hit.id", "0 - hit.cost AS score"
        )

    def _probe(
        self,
        state: DataFrame,
        strategy: SearchStrategy,
        k: int,
        exclude_own: bool,
        hits_type: str,
    ) -> DataFrame:
        directory_bc = state.sparkSession.sparkContext.broadcast(self.directory)
        min_score = coalesce(-get("hits", k - 1)["cost"].cast("double"), lit(-math.inf))
        queries = state.select("id", "vector", min_score.alias("floor"))
        probe_schema = f"{queries.schema.toDDL()}, shard int, centres array<int>"
        probes = queries.mapInArrow(
            lambda batches: _route_queries(batches, directory_bc.value, strategy),
            probe_schema,
        )

        index_df = self.rows.select(
            "shard", "id", "vector", array("centre").alias("centres")
        )
        combined_df = index_df.unionByName(probes, allowMissingColumns=True).withColumn(
            "is_query", col("floor").isNotNull()
        )
        num_shards = int(self.directory.shard.max(initial=0)) + 1
        partitioned_df = combined_df.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions("is_query")
        return partitioned_df.mapInArrow(
            lambda batches: _search_shard(
                batches, directory_bc.value.centres, strategy, k, exclude_own
            ),
            f"id long, hits {hits_type}",
        )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _top_k(hits: Column, k: int) -> Column:
    return F.slice(sort_array(hits), 1, k)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, math.ceil(len(points) * len(centroids) / _ELEMENTS_PER_BATCH) or 1
    )
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids with Lloyd's algorithm.

    Points are deduplicated first so that repeated points do not attract multiple centroids.
    """
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids]
    for _ in range(_K_MEANS_ITERATIONS if len(points) else 0):
        nearest = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(nearest, values, len(centroids)) for values in points.T]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _build_cell_directory(df: DataFrame, centroids: np.ndarray) -> CellDirectory:
    """Collect per-cell statistics. Rows are sorted by centroid, so there are fewer cells than shards plus centroids."""
    norm = sqrt(_squared_norm())
    cells = df.groupBy("shard", "centre").agg(
        count("*"), F.min("distance"), F.max("distance"), F.max(norm)
    )
    table = cells.toArrow().sort_by([("shard", "ascending"), ("centre", "ascending")])
    return CellDirectory(centroids, *(values.to_numpy() for values in table.columns))


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    directory: CellDirectory,
    strategy: SearchStrategy,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the centroids to probe in that shard."""
    if not len(directory.shard):
        return
    batch_size = max(
        _ELEMENTS_PER_BATCH
        // (
            len(directory.shard)
            + (directory.shard[-1] + 1) * directory.centres.shape[1]
        ),
        1,
    )
    for queries in _split_batches(batches, batch_size):
        vectors = Vectors.of(queries, directory.centres.shape[1])
        query_indices, cell_indices = np.nonzero(
            strategy.route(directory, vectors, queries["floor"].to_numpy())
        )
        query_shard_keys = query_indices * MAX_SHARDS + directory.shard[cell_indices]
        _, starts, counts = np.unique(
            query_shard_keys, return_index=True, return_counts=True
        )
        probes = queries.take(query_indices[starts]).append_column(
            "shard", directory.shard[cell_indices[starts]]
        )
        yield probes.append_column(
            "centres",
            pa.ListArray.from_arrays(
                lengths_to_offsets(counts), directory.centre[cell_indices]
            ),
        )


def _group_by_centroid(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each centroid id in the batch with the indices of the rows that reference it."""
    centroid_ids = batch["centres"].flatten().to_numpy()
    order = np.argsort(centroid_ids, kind="stable")
    row_indices = np.repeat(
        np.arange(len(batch)), batch["centres"].value_lengths().to_numpy()
    )[order]
    return (
        (centroid_ids[order[run.start]], row_indices[run])
        for run in equal_key_slices(centroid_ids[order])
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    centroids: np.ndarray,
    strategy: SearchStrategy,
    k: int,
    exclude_own: bool,
) -> Iterator[pa.RecordBatch]:
    """Search one shard. Its indexed vectors must precede the queries in ``batches``."""
    chunks = (
        batch[run]
        for batch in batches
        for run in equal_key_slices(np.asarray(batch["is_query"]))
    )
    cells, scans = {}, {}
    for is_query, group_chunks in groupby(
        chunks, lambda chunk: chunk["is_query"][0].as_py()
    ):
        if not is_query:
            index_batch = pa.concat_batches(list(group_chunks))
            vectors = Vectors.of(index_batch, centroids.shape[1])
            cells = {
                centroid_id: vectors[row_indices]
                for centroid_id, row_indices in _group_by_centroid(index_batch)
            }
            continue
        for queries in _split_batches(group_chunks, _QUERIES_PER_BATCH):
            accumulator = TopKAccumulator(
                Vectors.of(queries, centroids.shape[1]),
                queries["floor"].to_numpy(),
                k,
                exclude_own,
            )
            for centroid_id, query_indices in _group_by_centroid(queries):
                if centroid_id not in scans:
                    scans[centroid_id] = strategy.prepare(
                        centroids[centroid_id], cells.pop(centroid_id)
                    )
                scans[centroid_id](accumulator, query_indices)
            yield accumulator.to_batch()
