"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a fingerprint and a MinHash signature for each text in one scan, and deduplicate identical sets.
2. Generate candidate pairs with similar signatures using ``hamming_join``.
3. Verify the candidates against the full sets. Only texts that share a bucket key with another are shuffled,
   in blocks of related texts, so that each shuffled text is reused across many pairs.
4. Compute the connected components of the verified edges.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    pmod,
    xxhash64,
)

from tabselect.functions.columns import column, unique_column_name
from tabselect.llm import hamming_join
from tabselect.llm.batches import prepare_workers, slices_by_bytes, normalized_text
from tabselect.llm.components import connected_components
from tabselect.llm.shingles import ShingleSets
from tabselect.llm.signatures import SignatureScheme
from tabselect.operators.joins import find_hot_keys, lookup_join, salted_join
from tabselect.sources.scratch import materialize, scratch_path, scratch_scope
from tabselect.sources.tables import write_parquet

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 512
MAX_FALSE_NEGATIVE_RATE = 0.001

_SKETCH_SCHEMA = (
    "id long, n_bytes int, n_shingles long, fingerprint binary, signature binary"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a
    single shingle. There are no false positives. False negatives occur only when signatures differ too much by
    chance, and a scheme whose miss rate at the threshold exceeds ``MAX_FALSE_NEGATIVE_RATE`` is rejected.
    """

    shingle_words: int = 5
    percent: int = 80
    scheme: SignatureScheme = SignatureScheme()
    key: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )
        if self.scheme.miss_probability(self.percent / 100) > MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"for {self.percent}% similarity, choose a scheme with shorter chunks or more errors"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

        Rows with a null text or no words are never matched and are kept. So are rows with a null id, whose
        component is null. Rows with duplicate ids are all returned, and a match on any of their texts applies to
        that id. Empty input produces an empty result.
        """
        prepare_workers(docs.sparkSession)
        output_path = scratch_path(docs.sparkSession, "near_duplicates")
        texts = docs.select(
            column(self.key).cast("long").alias("id"),
            normalized_text(self.text).alias("text"),
        )
        with scratch_scope():
            sketches = materialize(texts.mapInArrow(self._sketch, _SKETCH_SCHEMA))
            grouped = sketches.where("fingerprint IS NOT NULL").groupBy(
                "fingerprint", "n_shingles", "signature"
            )
            unique_sets = materialize(
                grouped.agg(F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"))
            )
            roots = unique_sets.join(self._components(unique_sets, texts), "id", "left")
            roots = roots.selectExpr("fingerprint", "coalesce(root, id) AS root")

            component_id = coalesce("root", "id")
            result = salted_join(sketches, roots, "fingerprint", "left").select(
                col("id").alias(self.key),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
            return write_parquet(result, output_path)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``groups`` marks as ``kept``, with all columns, deduplicated by id and text."""
        key = unique_column_name("id", docs)
        groups = self.groups(docs).withColumnRenamed(self.key, key).dropna(subset=[key])
        id_stats = groups.groupBy(key).agg(
            F.max("kept").alias("kept"), count("*").alias("times")
        )
        keyed = docs.withColumn(key, column(self.key).cast("long"))
        result = lookup_join(
            keyed, id_stats.where("NOT kept OR times > 1").select(key), key, "anti"
        )
        duplicate_ids = id_stats.where("kept AND times > 1").select(key)
        if not duplicate_ids.isEmpty():
            result = result.unionByName(
                lookup_join(keyed, duplicate_ids, key, "semi").dropDuplicates(
                    [key, self.text]
                )
            )
        return result.drop(key)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_bytes(batch["text"])
        ):
            shingle_sets = ShingleSets.of(docs["text"], self.shingle_words)
            is_matchable = (shingle_sets.sizes > 0) & np.asarray(docs["id"].is_valid())
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.each()
            ]
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "n_bytes": pc.binary_length(docs["text"]).cast(pa.int32()),
                    "n_shingles": shingle_sets.sizes,
                    "fingerprint": pa.array(
                        fingerprints, pa.binary(), mask=~is_matchable
                    ),
                    "signature": pa.array(
                        map(bytes, self.scheme.sign(shingle_sets)), pa.binary()
                    ),
                }
            )

    def _components(self, unique_sets: DataFrame, texts: DataFrame) -> DataFrame:
        members = materialize(hamming_join.bucket_members(unique_sets, self.scheme))
        hot_keys = find_hot_keys(members, "key")
        leaders = materialize(hamming_join.bucket_leaders(members, hot_keys))
        profiles = materialize(_assign_blocks(leaders, unique_sets))
        candidate_texts = materialize(
            lookup_join(texts, profiles.select("id"), "id", "semi").distinct()
        )

        stars = connected_components(
            self._links(
                hamming_join.build_star_tiles(leaders, profiles), candidate_texts
            )
        )
        edges = self._links(
            hamming_join.build_remaining_tiles(members, profiles, stars, hot_keys),
            candidate_texts,
        )
        return connected_components(stars.union(edges))

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        cells = materialize(
            hamming_join.find_candidate_pairs(tiles, self.scheme, self.percent)
        )
        members = cells.select(
            col("cell").alias("wanted_in"), explode(array_distinct("pairs")).alias("id")
        )
        cogrouped = cells.groupBy("cell").cogroup(
            salted_join(members, texts, "id", "inner").groupBy("wanted_in")
        )
        return cogrouped.applyInArrow(
            lambda cell, texts: self._confirm(cell, texts), "id long, root long"
        )

    def _confirm(self, cell: pa.Table, texts: pa.Table) -> pa.Table:
        """Verify a cell's candidate pairs and return a spanning forest, skipping pairs that are already connected."""
        sets_by_id = defaultdict(list)
        shingle_sets = ShingleSets.of(
            texts["text"].combine_chunks(), self.shingle_words
        )
        for doc_id, shingles in zip(texts["id"].to_pylist(), shingle_sets.each()):
            sets_by_id[doc_id].append(shingles)

        groups = {doc_id: [doc_id] for doc_id in sets_by_id}
        for a, b in batched(
            cell["pairs"].combine_chunks().flatten().to_numpy().tolist(), 2
        ):
            if groups[a] is not groups[b] and any(
                map(self._are_alike, product(sets_by_id[a], sets_by_id[b]))
            ):
                smaller, larger = sorted([groups[a], groups[b]], key=len)
                larger += smaller
                groups.update(dict.fromkeys(smaller, larger))
        return pa.table(
            {"id": list(groups), "root": [group[0] for group in groups.values()]}
        )

    def _are_alike(self, shingle_sets: tuple[np.ndarray, np.ndarray]) -> bool:
        merged = np.sort(np.concatenate(shingle_sets))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def _assign_blocks(leaders: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Assign a ``block`` to each id that shares a bucket key: group by smallest leader, then split to bound size."""
    assignments = materialize(
        leaders.groupBy("id").agg(F.min("leader").alias("home")).join(unique_sets, "id")
    )
    load_factor = greatest(F.sum("n_bytes") / BLOCK_BYTES, count("*") / BLOCK_TEXTS)
    splits = assignments.groupBy("home").agg(ceil(load_factor).alias("parts"))
    block = xxhash64("home", pmod(xxhash64("id"), col("parts")))
    return salted_join(assignments, splits, "home", "inner").select(
        "id", "n_shingles", "signature", block.alias("block")
    )
