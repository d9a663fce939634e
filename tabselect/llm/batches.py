"""Helpers for processing Arrow batches inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tabselect.functions.columns import column
from tabselect.sources.shipping import ship_library

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default suits narrow rows. With whole documents, every task holds several off-heap copies of a much
    larger batch, in both the executor and its Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def normalized_text(text_col: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit("")))


def equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal consecutive keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return equal_key_slices(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into batches of about ``target_bytes`` each, preserving order."""
    return (
        texts[batch_slice]
        for texts in batches
        for batch_slice in slices_by_bytes(texts, target_bytes)
    )


def concat_binary_groups(parts: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive parts into one binary value per group, with ``group_sizes[i]`` parts in group ``i``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(group_sizes), parts),
        pa.scalar(b"", parts.type),
    )


def unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary values of little-endian 32-bit integers into lists of token ids."""
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    return pa.ListArray.from_arrays(
        lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4), ids
    )


@dataclass(frozen=True)
class Pieces:
    """The non-empty words or lines of a batch of texts, dictionary-encoded and in input order."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """Split texts into words on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, split_texts: pa.ListArray) -> "Pieces":
        encoded = split_texts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_indices = pc.list_parent_indices(split_texts).to_numpy()
        non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        row_indices = row_indices[non_empty]
        return cls(
            encoded.dictionary,
            codes[non_empty],
            row_indices,
            np.bincount(row_indices, minlength=len(split_texts)),
        )

    def total(self, weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the weights of each text's words or lines, given one weight per vocabulary entry."""
        return np.bincount(
            self.owners, np.asarray(weights)[self.codes], len(self.counts)
        )


class BoundedCache(dict):
    """A memoization cache that computes values on first lookup and holds at most ``capacity`` entries.

    When full, it evicts the most recently inserted half, since keys seen first tend to be the most frequent.
    """

    def __init__(self, function: Callable, capacity: int):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable):
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        value = self[key] = self._function(key)
        return value
