"""Array and string column expressions that scale near-linearly with document length."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    concat_ws,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CHUNK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return indices from 0 to ``count`` (exclusive), or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``ceil(count * fraction)`` without floating-point error."""
    return ceil(count * lit(Decimal(str(fraction)))).cast("int")


def _powers_of_two(limit: Column) -> Column:
    return transform(
        index_range(length(F.bin(limit))),
        lambda bits: call_function("shiftleft", lit(1), bits),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride each pass avoids copying the array for every append."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: aggregate(_powers_of_two(size(initial)), initial, scan_step),
    )


def count_below(
    sorted_array: Column, value: Column, key: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Count the elements of an ascending array whose ``key`` is less than ``value``, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            key(get(sorted_array, count + step - 1)) < value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(size(sorted_array))), lit(0), search_step)


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``matches`` as structs of ``start``, exclusive ``end`` (both code point offsets) and ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def compute_spans(match_values: Column) -> Column:
        gaps = F.slice(
            split(when(size(match_values) > 0, text).otherwise(""), pattern),
            1,
            size(match_values),
        )
        segment_lengths = zip_with(
            gaps, match_values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            match_values, running(segment_lengths, lambda a, b: a + b), build_span
        )

    return let(matches(text, pattern), compute_spans)


def ascii_char_class(characters: Iterable[str], negate: bool = False) -> str:
    """Build an ASCII regex character class. Java checks listed characters in one lookup; ranges are much slower."""
    return (
        "["
        + "^" * negate
        + "".join(f"\\x{ord(character):02x}" for character in characters)
        + "]"
    )


def chunk_text(text: Column) -> Column:
    """Split text into chunks for ``cut``, since a plain substring scans from the start of the text on every call."""
    return matches(text, f"(?s).{{1,{CHUNK_CHARS}}}+")


def cut(chunks: Column, start: Column, end: Column) -> Column:
    """Extract the substring from code point ``start`` to ``end`` (exclusive) from the output of ``chunk_text``."""
    first_chunk, last_chunk = (
        floor(offset / CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = concat_ws(
        "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
    )
    return substring(joined_chunks, start % CHUNK_CHARS + 1, end - start)
