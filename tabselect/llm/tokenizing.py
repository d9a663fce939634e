"""Encode texts with a tokenizer from the ``tokenizers`` library."""

from array import array
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabselect.llm.batches import (
    Pieces,
    concat_binary_groups,
    lengths_to_offsets,
    unpack_token_ids,
)

_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 200
_WHITESPACE_SAMPLE = " One  two,\tthree's\n4 5 "


class DocumentTokenizer:
    """Encode each text as token ids followed by ``end_id``. Special token strings are treated as ordinary text.

    ``by_word`` is for tokenizers that discard whitespace and never merge across it. They encode a text as the
    concatenation of its words' token ids, so each distinct word can be tokenized once and cached.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_word = by_word
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _ENTRY_SCHEMA.empty_table()
        if by_word and self._whole(_WHITESPACE_SAMPLE) != b"".join(
            map(self._whole, _WHITESPACE_SAMPLE.split())
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "DocumentTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def __reduce__(self):
        return type(self), (self._definition, self._end_id, self._by_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a batch."""
        if self._by_word:
            packed_ids = self._word_by_word(texts)
        else:
            packed_ids = pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        return unpack_token_ids(
            pc.binary_join_element_wise(
                packed_ids, self._end_id.to_bytes(4, "little"), b""
            )
        )

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = Pieces.words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        cached_entries = self._known.filter(pc.is_in(self._known["word"], vocabulary))
        new_words = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, cached_entries["word"].combine_chunks()))
        )
        word_batches = batched(
            new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        new_entries = pa.table(
            [new_words, [ids for batch in word_batches for ids in self._each(batch)]],
            schema=_ENTRY_SCHEMA,
        )
        # Words seen first tend to be the most frequent, so evict the newer half when the cache is full.
        retained_entries = (
            self._known
            if len(self._known) < _REMEMBERED_WORDS
            else self._known[: _REMEMBERED_WORDS // 2]
        )
        self._known = pa.concat_tables([retained_entries, new_entries])

        entries = pa.concat_tables([cached_entries, new_entries])
        packed_ids = (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, entries["word"].combine_chunks()))
        )
        return concat_binary_groups(packed_ids.take(words.codes), words.counts)

    def _each(self, words: tuple[str, ...]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        packed_ids = array("I", encoding.ids).tobytes()
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        byte_offsets = 4 * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return [
            packed_ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ]
