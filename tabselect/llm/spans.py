"""Column expressions that find, filter and replace text spans within a single row.

Offsets are zero-based code point positions, and end offsets are exclusive. Runtime is roughly linear in the text
length, even with a very large number of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

CONTEXT_LENGTH = 40

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string, before: string>>"
_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial 0 followed by the running results of folding ``values`` into it with ``combine``.

    Each append copies the array, so results are accumulated in blocks and concatenated to the output one block at a time.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_blocks(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            carry = array(element_at(acc, -1))
            return concat(
                acc,
                F.slice(
                    aggregate(
                        F.slice(values, start, _BLOCK_SIZE), carry, append_result
                    ),
                    2,
                    _BLOCK_SIZE,
                ),
            )

        block_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE)
        )
        return aggregate(block_starts, array(lit(0)), append_block)

    return let(values, scan_blocks)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return leftmost non-overlapping matches as ``start``, ``end``, ``value`` and ``before`` (unmatched left context).

    ``prefilter`` is a cheap predicate that must hold for every text with a match. The pattern must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    substring(gaps[i], -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
                ),
            )

        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            build_match_structs,
        )

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)
    return coalesce(
        matches if prefilter is None else when(prefilter, matches),
        array().cast(_MATCHES_SCHEMA),
    )


def sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return ``func(sorted_spans, max_ends)`` for an array of structs whose first fields are ``start`` and ``end``.

    ``sorted_spans`` is ordered by start offset, and ``max_ends[i]`` is the maximum end offset of the spans before index i.
    """

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        )

    return let(sort_array(spans), apply_with_max_ends)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``, skipping spans contained in an earlier one."""

    def rewrite(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(_BYTE_ORDER_MARK), substr(encoded, 4 * start + 1, 4 * (end - start))
            )
            return decode(with_bom, "UTF-32")

        def render(span: Column, i: Column) -> Column:
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(sorted_spans, render), ""),
            slice_text(element_at(max_ends, -1), F.length(text)),
        )

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
    rewritten = let(
        encode(text, "UTF-32"),
        lambda encoded: sweep_spans(spans, lambda *args: rewrite(encoded, *args)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
