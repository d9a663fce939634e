"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair is compatible:
running BPE on their concatenated bytes returns the same two tokens. The merges therefore need not be replayed.
An Aho-Corasick automaton finds the longest token at each position, and the encoder backtracks to shorter ones
until adjacent tokens are compatible. Each prefix has only one compatible encoding, which keeps the search linear.
"""

from array import array
from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tabselect.functions.columns import column
from tabselect.llm.batches import (
    BoundedCache,
    rebatch_by_bytes,
    concat_binary_groups,
    prepare_workers,
    normalized_text,
    unpack_token_ids,
)

# Pre-tokenisation pattern of the public 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 340_000
_PAIR_CACHE_SIZE = 340_000


class BytePairCodec:
    """A BPE codec that encodes each match of ``pattern`` separately. ``ranks`` must cover all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._definition = (dict(ranks), pattern)
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("the split pattern must not have capturing groups")
        # The automaton matches strings, so represent each byte as the Latin-1 character with the same value.
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = {rank: token_str for token_str, rank in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        for token_str, token_id in self._ids.items():
            self._automaton.add_word(token_str, (len(token_str) - 1, token_id))
        self._automaton.make_automaton()
        self._token_ids = pa.array(ranks.values(), pa.int64())
        self._token_bytes = pa.array(ranks.keys(), pa.binary())
        self._shorter = BoundedCache(self._longest_prefix, len(ranks))
        self._compatible = BoundedCache(self._survive_merging, _PAIR_CACHE_SIZE)
        self._pieces = BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def __reduce__(self):
        return type(self), self._definition

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian 32-bit integers."""
        encode_cached = self._pieces.__getitem__
        split = self._split.findall
        return pa.array(
            [b"".join(map(encode_cached, split(text))) for text in texts.to_pylist()],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        tokens = self._token_bytes.take(
            pc.index_in(ids.flatten().cast(pa.int64()), self._token_ids)
        )
        return concat_binary_groups(tokens, ids.value_lengths().fill_null(0).to_numpy())

    def _encode_piece(self, piece: str) -> bytes:
        chars = piece.encode().decode("latin-1")
        longest_match = [0] * (len(chars) + 1)
        for end, (end_offset, token_id) in self._automaton.iter(chars):
            longest_match[end - end_offset] = token_id

        ids = array("I")
        position = 0
        token_id = longest_match[0]
        while position < len(chars):
            if token_id is None:
                rejected_id = ids.pop()
                position -= len(self._spellings[rejected_id])
                token_id = self._shorter[rejected_id]
            elif not ids or self._compatible[ids[-1] << 32 | token_id]:
                ids.append(token_id)
                position += len(self._spellings[token_id])
                token_id = longest_match[position]
            else:
                token_id = self._shorter[token_id]
        return ids.tobytes()

    def _longest_prefix(self, token_id: int) -> int | None:
        token_str = self._spellings[token_id]
        prefixes = (token_str[:length] for length in range(len(token_str) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), None
        )

    def _survive_merging(self, packed_pair: int) -> bool:
        token_pair = [
            self._spellings[token_id] for token_id in divmod(packed_pair, 1 << 32)
        ]
        parts = list("".join(token_pair))
        while len(parts) > 1:
            ranks = [
                self._ids.get(left + right, inf) for left, right in pairwise(parts)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == token_pair


def _on_executors(df: DataFrame, codec: BytePairCodec) -> Broadcast:
    """Broadcast the codec. Each worker deserialises it once, so its tasks reuse the automaton and caches."""
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(codec)


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Encode each text in full and add ``token_ids`` and their count ``n_tokens``, without a shuffle.

    The ids are an array or, with ``packed``, one binary value of little-endian 32-bit integers. ``decode_again``
    also adds ``decoded``, the round-tripped bytes, in the same pass. Null or empty text produces no ids, special
    token strings are encoded as ordinary text, and duplicate rows are preserved.
    """
    codec_bc = _on_executors(docs, codec)
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    fields |= {"decoded": "binary"} if decode_again else {}

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches):
            packed_ids = codec_bc.value.encode(texts)
            ids = unpack_token_ids(packed_ids)
            columns = [
                packed_ids if packed else ids,
                ids.value_lengths().cast(pa.int64()),
            ]
            columns += [codec_bc.value.decode(ids)] if decode_again else []
            yield pa.StructArray.from_arrays(columns, list(fields))

    result = encode_udf(normalized_text(text_col))
    return docs.withColumns({name: result[name] for name in fields})


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids into a binary ``decoded`` column, which may not be valid UTF-8.

    A null array decodes to empty bytes. An array containing a null or out-of-vocabulary id decodes to null.
    """
    codec_bc = _on_executors(df, codec)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return df.withColumn("decoded", decode_udf(column(ids_col)))
