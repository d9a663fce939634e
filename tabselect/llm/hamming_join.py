"""A multi-index Hamming join that finds similar signatures without enumerating all pairs of near-duplicates.

Signatures that share a key form a bucket. Buckets are compared in two passes, in tiles of at most about
``TILE_SIDE`` members per side. ``build_star_tiles`` pairs each member only with its bucket's leader, which is linear
and connects most of a cluster. ``build_remaining_tiles`` then covers every pair still in different components.

A ``profiles`` table holds each id's ``n_shingles``, ``signature`` and the ``block`` in which its pairs are verified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tabselect.llm.batches import lengths_to_offsets
from tabselect.llm.signatures import SignatureScheme
from tabselect.operators.joins import find_hot_keys, salted_join
from tabselect.sources.scratch import materialize

TILE_SIDE = 1_024

_PAIRS_PER_BATCH = 1 << 16
_ALONE, _FIRST_OF_SEVERAL, _LATER = 0, 1, 2


def _symbols(signatures: pa.Array, scheme: SignatureScheme) -> np.ndarray:
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, scheme.length)


def bucket_members(signatures: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the (``key``, ``id``) postings of every key shared by two or more signatures.

    A key that repeats within a batch is known to be shared, so only its first row in that batch is counted by key.
    This avoids the skew of shuffling all rows of a hot key to one task.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = scheme.keys(_symbols(batch["signature"], scheme))
            ids = np.repeat(batch["id"].to_numpy(), keys.shape[1])
            _, first_idx, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            roles = np.full(keys.size, _LATER, np.int8)
            roles[first_idx] = np.where(counts > 1, _FIRST_OF_SEVERAL, _ALONE)
            yield pa.record_batch({"key": keys.ravel(), "id": ids, "role": roles})

    postings = signatures.select("id", "signature").mapInArrow(
        emit_postings, "key long, id long, role byte"
    )
    partition_key = when(F.col("role") == _LATER, xxhash64("key", "id")).otherwise(
        F.col("key")
    )
    counted = postings.withColumn(
        "met", count("*").over(Window.partitionBy(partition_key))
    )
    return counted.where((F.col("met") > 1) | (F.col("role") != _ALONE)).select(
        "key", "id"
    )


def bucket_leaders(members: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Return distinct (``id``, ``leader``) pairs, where a leader is the smallest id in one of the id's buckets."""
    leaders = members.groupBy("key").agg(F.min("id").alias("leader"))
    return (
        salted_join(members, leaders, "key", "inner", hot_keys)
        .select("id", "leader")
        .distinct()
    )


def _member_struct(component: Column) -> Column:
    return struct(
        "id", component.alias("component"), "n_shingles", "signature", "block"
    )


def build_star_tiles(leaders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one tile per leader and block, pairing the leader with the other members of its buckets."""
    members = leaders.where("id != leader").join(profiles, "id")
    tiles = members.groupBy("leader", "block").agg(
        collect_list(_member_struct(F.col("id"))).alias("lefts")
    )
    leader_profiles = profiles.select(
        F.col("id").alias("leader"), array(_member_struct(F.col("id"))).alias("rights")
    )
    joined = salted_join(
        tiles, leader_profiles, "leader", "inner", find_hot_keys(leaders, "leader")
    )
    return joined.select(lit(None).cast("long").alias("key"), "lefts", "rights")


def build_remaining_tiles(
    members: DataFrame, profiles: DataFrame, components: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Build tiles that pair the members outside a bucket's largest component with all members of the bucket."""
    labeled = members.join(components, "id", "left").selectExpr(
        "key", "id", "coalesce(root, id) AS component"
    )
    labeled = materialize(labeled)
    component_sizes = labeled.groupBy("key", "component").count()
    largest_component = F.max(struct("count", "component")).alias("main")
    buckets = component_sizes.groupBy("key").agg(
        F.sum("count").alias("size"), largest_component
    )
    multi_component_buckets = buckets.where("size > main.count")
    candidates = salted_join(
        labeled, multi_component_buckets, "key", "inner", hot_keys
    ).join(profiles, "id")

    in_largest = F.col("component") == F.col("main.component")
    n_rows = ceil((F.col("size") - F.col("main.count")) / TILE_SIDE)
    n_cols = ceil(F.col("size") / TILE_SIDE)
    tile_row = pmod(xxhash64("id"), n_rows)
    tile_col = pmod(xxhash64("id"), n_cols)

    def assign_tile(row: Column, col: Column, is_left: bool) -> Column:
        return struct(row.alias("row"), col.alias("col"), lit(is_left).alias("is_left"))

    left_tiles = transform(
        sequence(lit(0), n_cols - 1), lambda col: assign_tile(tile_row, col, True)
    )
    right_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: assign_tile(row, tile_col, False)
    )
    # A pair is kept only if its left component id is higher, so the largest component must have the lowest id.
    member = _member_struct(
        when(in_largest, np.iinfo(np.int64).min).otherwise(F.col("component"))
    )
    assignments = inline(
        when(in_largest, right_tiles).otherwise(concat(left_tiles, right_tiles))
    )
    tiles = candidates.select("key", member.alias("member"), assignments).groupBy(
        "key", "row", "col"
    )
    return tiles.agg(
        collect_list(when(F.col("is_left"), F.col("member"))).alias("lefts"),
        collect_list(when(~F.col("is_left"), F.col("member"))).alias("rights"),
    ).drop("row", "col")


def find_candidate_pairs(
    tiles: DataFrame, scheme: SignatureScheme, percent: int
) -> DataFrame:
    """Find the pairs in each tile within the scheme's Hamming threshold whose sizes allow ``percent`` similarity.

    The result has one row per ``cell`` (a pair of blocks), with ``pairs`` as a flattened array of id pairs. A pair
    that shares several keys is emitted only by the tile of its first shared key.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            matches
            for batch in batches
            for matches in _compare_tiles(batch, scheme, percent)
        )

    candidates = tiles.mapInArrow(compare_batches, "cell long, pairs array<long>")
    return candidates.groupBy("cell").agg(flatten(collect_list("pairs")).alias("pairs"))


class _TileSide:
    """The members on one side of a batch of tiles, flattened into arrays in tile order."""

    def __init__(self, member_lists: pa.ListArray, scheme: SignatureScheme):
        members = member_lists.flatten()
        self.counts = member_lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.counts)
        self.signatures = _symbols(members.field("signature"), scheme)
        self.ids, self.components, self.sizes, self.blocks = (
            members.field(name).to_numpy()
            for name in ("id", "component", "n_shingles", "block")
        )


def _compare_tiles(
    tiles: pa.RecordBatch, scheme: SignatureScheme, percent: int
) -> Iterator[pa.RecordBatch]:
    lefts = _TileSide(tiles["lefts"], scheme)
    rights = _TileSide(tiles["rights"], scheme)
    keys = tiles["key"].fill_null(0).to_numpy()
    is_star = np.asarray(tiles["key"].is_null())
    pair_offsets = lengths_to_offsets(lefts.counts * rights.counts)
    for start in range(0, pair_offsets[-1], _PAIRS_PER_BATCH):
        pair_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, pair_offsets[-1]))
        tile = np.searchsorted(pair_offsets, pair_idx, "right") - 1
        left, right = np.divmod(pair_idx - pair_offsets[tile], rights.counts[tile])
        left = left + lefts.starts[tile]
        right = right + rights.starts[tile]

        sizes = lefts.sizes[left], rights.sizes[right]
        is_candidate = 100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
        is_candidate &= lefts.components[left] > rights.components[right]
        tile = tile[is_candidate]
        left = left[is_candidate]
        right = right[is_candidate]

        mismatches = lefts.signatures[left] != rights.signatures[right]
        is_close = np.count_nonzero(mismatches, axis=1) <= scheme.radius + scheme.margin
        tile = tile[is_close]
        left = left[is_close]
        right = right[is_close]
        should_emit = is_star[tile] | (
            scheme.first_shared_key(lefts.signatures[left], mismatches[is_close])
            == keys[tile]
        )
        left = left[should_emit]
        right = right[should_emit]

        # Block ids are hashes, so their sum identifies the cell regardless of which block is on the left.
        cells = lefts.blocks[left] + rights.blocks[right]
        order = np.argsort(cells)
        cell_ids, counts = np.unique(cells, return_counts=True)
        ids = np.column_stack(
            [lefts.ids[left[order]], rights.ids[right[order]]]
        ).ravel()
        yield pa.record_batch(
            {
                "cell": cell_ids,
                "pairs": pa.ListArray.from_arrays(lengths_to_offsets(2 * counts), ids),
            }
        )
