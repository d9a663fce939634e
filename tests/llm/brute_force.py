"""Brute-force reference implementations of the operators."""

import hashlib
import re
import struct
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tabselect.llm.byte_bpe import SPLIT_PATTERN
from tabselect.llm.vocabularies import read_ranks, vocabulary_path


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def duplicate_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: frozenset, right: frozenset) -> bool:
        if not left or 100 * min(len(left), len(right)) < 80 * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    roots = components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def rank_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def public_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    return rank_encoding(read_ranks(vocabulary_path(name)))


@cache
def public_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenize_document(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return [*public_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def nearest_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    """Return (query id, rank, id, score) for each query's top ``k`` vectors by inner product, excluding itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id])).sum(axis=1)
        top_k = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[index].item(), scores[index].item())
            for rank, index in enumerate(top_k, 1)
        ]
    return rows


def mix_targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's ``max_epochs`` cap."""
    targets, remaining, uncapped = (
        defaultdict(float),
        Fraction(budget) * sum(sizes.values()),
        set(weights) & set(sizes),
    )
    while uncapped:
        scale = remaining / sum(Fraction(weights[source]) for source in uncapped)
        capped = {
            source
            for source in uncapped
            if scale * Fraction(weights[source]) > max_epochs * sizes[source]
        }
        if not capped:
            targets.update(
                {
                    source: float(scale * Fraction(weights[source]))
                    for source in uncapped
                }
            )
            break
        targets.update({source: float(max_epochs * sizes[source]) for source in capped})
        remaining, uncapped = (
            remaining - sum(max_epochs * sizes[source] for source in capped),
            uncapped - capped,
        )
    return {source: targets[source] for source in sizes}


def round_robin_weights(sources, weights=(5, 2, 1)) -> dict:
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {
        source: weights[index % len(weights)]
        for index, source in enumerate(sorted_sources)
    }
