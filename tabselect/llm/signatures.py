"""b-bit MinHash signatures and LSH bucket keys that are guaranteed to collide for nearby signatures.

A signature is split into ``chunks``. If two signatures differ in fewer than ``chunks * (errors + 1)`` symbols, then
by the pigeonhole principle some chunk differs in at most ``errors``. Each chunk produces one key for every way
of masking that many of its symbols, so the two signatures share a key.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

from tabselect.llm.shingles import ShingleSets

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SignatureScheme:
    """MinHash and LSH parameters. The defaults give 126 symbols and a false negative rate of about 1e-6 at similarity 0.8.

    Pairs just beyond the radius nearly always share a key too, so those within ``margin`` of it are also accepted.
    Longer chunks produce fewer false positive candidates, but need a higher ``errors`` for the same radius.
    """

    chunks: int = 21
    chunk_length: int = 6
    errors: int = 1
    margin: int = 7
    bits: int = 8
    seed: int = 1

    def __post_init__(self):
        if not (
            self.chunks > 0
            and 0 <= self.errors < self.chunk_length
            and 1 <= self.bits <= 8
        ):
            raise ValueError(
                "a scheme needs chunks that are longer than their errors, and 1 to 8 bits per symbol"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The largest Hamming distance, in symbols, at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Bound the probability that a pair with this Jaccard similarity shares no key or exceeds ``radius + margin``."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)

        def binomial_tail(max_errors: int, num_symbols: int) -> float:
            error_counts = range(max_errors + 1, num_symbols + 1)
            return sum(
                comb(num_symbols, k)
                * p_mismatch**k
                * (1 - p_mismatch) ** (num_symbols - k)
                for k in error_counts
            )

        p_no_shared_key = binomial_tail(self.errors, self.chunk_length) ** self.chunks
        return p_no_shared_key + binomial_tail(self.radius + self.margin, self.length)

    def sign(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute one signature row per shingle set. An empty set has an all-zero signature."""
        is_nonempty = shingle_sets.sizes > 0
        hashes = (shingle_sets.hashes >> np.uint64(32)).astype(np.uint32)
        starts = shingle_sets.offsets[:-1][is_nonempty]
        min_hashes = np.zeros((self.length, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(hashes)
        for symbol_index, (multiplier, offset) in enumerate(self._permutations):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += offset
            min_hashes[symbol_index, is_nonempty] = np.minimum.reduceat(
                permuted, starts
            )
        return np.ascontiguousarray(
            (min_hashes.T * _HASH_MULTIPLIER) >> np.uint32(32 - self.bits), np.uint8
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit bucket keys per signature."""
        symbols = self._chunked(signatures).astype(np.int64)
        return (symbols @ self._factors.T + self._offsets).reshape(
            -1, self._offsets.size
        )

    def first_shared_key(
        self, signatures: np.ndarray, mismatches: np.ndarray
    ) -> np.ndarray:
        """Return each pair's first shared key, given one of its signatures and its mismatch mask. Pairs must share a key."""
        pair_indices = np.arange(len(signatures))
        mismatches = self._chunked(mismatches)
        chunk_indices = (mismatches.sum(axis=2) <= self.errors).argmax(axis=1)
        mask_indices = (
            mismatches[pair_indices, chunk_indices] @ (self._factors.T != 0)
        ).argmin(axis=1)
        symbols = self._chunked(signatures)[pair_indices, chunk_indices].astype(
            np.int64
        )
        return (symbols * self._factors[mask_indices]).sum(axis=1) + self._offsets[
            chunk_indices, mask_indices
        ]

    def _chunked(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.chunks, self.chunk_length)

    def _random_odd(self, stream_id: int, *shape: int) -> np.ndarray:
        return (
            np.random.PCG64([self.seed, stream_id]).random_raw(shape).view(np.int64) | 1
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return self._random_odd(0, self.length, 2).astype(np.uint32)

    @cached_property
    def _factors(self) -> np.ndarray:
        """Random hash coefficients with one row per mask and one column per chunk position. Masked positions are 0."""
        masks = list(combinations(range(self.chunk_length), self.errors))
        is_unmasked = np.array(
            [
                [position not in mask for position in range(self.chunk_length)]
                for mask in masks
            ]
        )
        return self._random_odd(1, *is_unmasked.shape) * is_unmasked

    @cached_property
    def _offsets(self) -> np.ndarray:
        return self._random_odd(2, self.chunks, len(self._factors))
