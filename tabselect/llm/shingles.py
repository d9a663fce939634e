"""Compute word shingle sets for a batch of texts, stored as sorted 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabselect.llm.batches import Pieces, lengths_to_offsets, equal_key_slices

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets, where the set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Hash each text's distinct word n-grams, lowercasing A-Z. A text shorter than ``shingle_words`` is one shingle."""
        return cls.of_words(Pieces.words(pc.ascii_lower(texts)), shingle_words)

    @classmethod
    def of_words(cls, words: Pieces, shingle_words: int) -> "ShingleSets":
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        word_counts = words.counts[words.owners]
        remaining_words = lengths_to_offsets(words.counts)[
            words.owners + 1
        ] - np.arange(len(word_hashes))

        hashes = word_hashes.copy()
        for step in range(1, shingle_words):
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
            hashes[:-step] += word_hashes[step:] * (remaining_words[:-step] > step)
        starts_shingle = (remaining_words >= shingle_words) | (
            remaining_words == word_counts
        )
        hashes = hashes[starts_shingle]
        text_ids = words.owners[starts_shingle]

        for text_slice in equal_key_slices(text_ids):
            hashes[text_slice].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        return cls(
            hashes[is_first],
            lengths_to_offsets(
                np.bincount(text_ids[is_first], minlength=len(words.counts))
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return [
            self.hashes[start:stop]
            for start, stop in zip(self.offsets, self.offsets[1:])
        ]
