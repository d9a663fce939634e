"""Text statistics that distinguish prose from menus, spam and repetition in any whitespace-delimited language."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabselect.llm.batches import Pieces
from tabselect.llm.shingles import ShingleSets

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:?'\"-()",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    a and are as be by for in is it of on that the this to was with
    das den der die ein eine ist mit nicht und von zu
    dans de des du en et la le les pour que un une
    con del el las los no para por se y""".split()


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics for a batch of full texts, keyed by name. A ratio with a zero denominator is 0."""
    return dict(
        (*_byte_statistics(texts), *_word_statistics(texts), *_line_statistics(texts))
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    ).reshape(-1, 256)
    frequencies = _safe_ratio(counts, counts.sum(axis=1, keepdims=True))
    yield "bytes", counts.sum(axis=1)
    yield "byte_entropy", -(
        frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))
    ).sum(axis=1)
    for name, byte_values in _BYTE_CLASSES.items():
        yield f"{name}_share", _safe_ratio(
            counts[:, list(byte_values)].sum(axis=1), counts.sum(axis=1)
        )


def _count_occurrences(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, vocabulary code and occurrence count for each distinct (text, piece) pair."""
    vocab_size = max(len(pieces.vocabulary), 1)
    pair_keys, counts = np.unique(
        pieces.owners * vocab_size + pieces.codes, return_counts=True
    )
    return *np.divmod(pair_keys, vocab_size), counts


def _word_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    words = Pieces.words(pc.ascii_lower(texts))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    yield "words", words.counts
    for name, values in {
        "mean_word_length": lengths,
        "short_word_share": lengths <= 3,
        "long_word_share": lengths >= 15,
        "alphabetic_word_share": pc.utf8_is_alpha(words.vocabulary),
        "stop_word_share": pc.is_in(words.vocabulary, pa.array(_STOP_WORDS)),
    }.items():
        yield name, _safe_ratio(words.total(values), words.counts)

    text_indices, _, counts = _count_occurrences(words)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    yield "top_word_share", _safe_ratio(max_counts, words.counts)
    yield "distinct_word_share", _safe_ratio(
        np.bincount(text_indices, minlength=len(texts)), words.counts
    )
    yield "distinct_trigram_share", _safe_ratio(
        ShingleSets.of_words(words, 3).sizes, words.counts - 2
    )


def _line_statistics(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    lines = Pieces.lines(texts)
    lengths = pc.binary_length(lines.vocabulary).to_numpy()
    is_sentence = pc.match_substring_regex(lines.vocabulary, r"""[.!?"]\s*$""")
    text_indices, codes, counts = _count_occurrences(lines)
    repeated_bytes = np.bincount(
        text_indices, (counts - 1) * lengths[codes], len(texts)
    )
    yield "lines", lines.counts
    yield "mean_line_length", _safe_ratio(lines.total(lengths), lines.counts)
    yield "sentence_line_share", _safe_ratio(lines.total(is_sentence), lines.counts)
    yield "repeated_line_share", _safe_ratio(
        np.bincount(text_indices, counts - 1, len(texts)), lines.counts
    )
    yield "repeated_line_byte_share", _safe_ratio(repeated_bytes, lines.total(lengths))


STATISTIC_NAMES = tuple(compute_text_statistics(pa.array([""])))
