"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from tallybook.scale.joins import lookup
from tallybook.scale.sizing import get_shuffle_partitions
from tallybook.session import materialize

MAX_EDIT_DISTANCE = 2
# More segments mean more signatures per string, and fewer unrelated strings that share one.
NUM_SEGMENTS = 16
# Signature blocks with more reference strings than this are split again. Affects performance, never the result.
MAX_BLOCK_SIZE = 64


def _inline_literal_rows(
    rows: list[tuple[int, int]], first_col: str, second_col: str
) -> Column:
    structs = ", ".join(
        f"struct({a} AS {first_col}, {b} AS {second_col})" for a, b in rows
    )
    return inline(expr(f"array({structs})"))


def _compute_signatures(
    df: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """For each pair of segments in ``part``, hash the rest into ``signature`` and keep the pair as the new ``part``.

    Each entry in ``length_deltas`` is an assumed change in the lengths of the two omitted segments, used to
    split the string at the segment boundaries of the unedited string.
    """
    text = col("part")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    original_length = col("length") - total_delta

    def get_boundary(segment: Column) -> Column:
        return floor(segment * original_length / NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return substring(text, start + 1, end - start)

    first, second = col("first"), col("second")
    offsets = [lit(0), get_boundary(first), get_boundary(first + 1) + first_delta]
    offsets += [
        get_boundary(second) + first_delta,
        get_boundary(second + 1) + total_delta,
        original_length + total_delta,
    ]
    substrings = [get_substring(start, end) for start, end in zip(offsets, offsets[1:])]
    signature = xxhash64("signature", original_length, first, second, *substrings[::2])
    # Each string expands into many signatures, so spread even a small input over all partitions.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(column))
        .withColumn("length", length(text))
        .select(
            "*", _inline_literal_rows(length_deltas, "first_growth", "second_growth")
        )
        .filter(original_length >= 0)
        .select(
            "*",
            _inline_literal_rows(
                list(combinations(range(NUM_SEGMENTS), 2)), "first", "second"
            ),
        )
        .filter((offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            column,
            signature.alias("signature"),
            concat(*substrings[1::2]).alias("part"),
        )
    )


def _iter_signature_matches(
    query_df: DataFrame, reference_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield the pairs that share a signature, level by level. Each level omits an eighth of the previous ``part``."""
    (query_col,), (reference_col,) = query_df.columns, reference_df.columns
    delta_range = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a in delta_range
        for b in delta_range
        if abs(a) + abs(b) <= MAX_EDIT_DISTANCE
    ]
    query_df, reference_df = (
        df.selectExpr("*", "0L AS signature", f"{df.columns[0]} AS part")
        for df in (query_df, reference_df)
    )
    while True:
        reference_signatures = _compute_signatures(
            reference_df, reference_col, [(0, 0)]
        )
        query_signatures = _compute_signatures(query_df, query_col, length_deltas)
        oversized_blocks = materialize(
            reference_signatures.filter(length("part") > MAX_EDIT_DISTANCE)
            .groupBy("signature")
            .count()
            .filter(col("count") > MAX_BLOCK_SIZE)
        )
        small_blocks = lookup(
            reference_signatures.drop("part"), oversized_blocks, "signature", how="anti"
        )
        # Force a sort-merge join: Spark estimates signatures to be as small as their strings and might broadcast them.
        yield lookup(
            small_blocks,
            query_signatures.drop("part").hint("merge"),
            "signature",
            how="inner",
        ).select(query_col, reference_col)
        if oversized_blocks.isEmpty():
            return
        query_df = materialize(
            lookup(
                query_signatures, oversized_blocks, "signature", how="semi"
            ).distinct()
        )
        reference_df = materialize(
            lookup(
                reference_signatures,
                query_df.select("signature").distinct(),
                "signature",
                how="semi",
            )
        )


def generate_candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return candidate string pairs, including every pair within two edits. May contain duplicates.

    Two edits affect at most two segments of the reference string and leave the rest unchanged, so a matching
    pair always shares a signature. A signature covers seven eighths of a string, which separates strings that
    only share common words, and the number of signatures does not depend on string length. When many strings
    differ only in the omitted part, such as a trailing code, the search is repeated on that part.
    """
    return reduce(DataFrame.union, _iter_signature_matches(query_df, reference_df))


def fuzzy_join(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all pairs within an edit ``distance`` of two, from two single-column tables of distinct strings."""
    pairs = generate_candidate_pairs(query_df, reference_df)
    return (
        pairs.withColumn("distance", levenshtein(*pairs.columns, MAX_EDIT_DISTANCE))
        .filter("distance >= 0")
        .distinct()
    )
