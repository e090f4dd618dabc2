"""Document fingerprinting with closed syncmers (Edgar, 2021).

A token k-gram is a closed syncmer if its first or last s-gram has the minimum hash of all its s-grams. Selection
depends only on the k-gram, not on its context, so a passage has the same anchors in every document that contains
it. Any k - s consecutive k-grams include a syncmer, so every shared passage of 2k - s - 1 tokens is detected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallybook.llm.arrays import count_below, index_range, let, matches


@dataclass(frozen=True)
class Syncmers:
    """Selects ``k``-token anchors by their ``s``-gram hashes, with a density of about 2 / (k - s + 1).

    Tokens are matches of the ``token`` regex: by default words, with very long ones split into chunks. For scripts
    written without spaces, use single-character tokens and a larger ``k``.
    """

    k: int = 8
    s: int = 2
    token: str = r"\S{1,24}+"

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, each with its k-gram ``hash`` and start ``position``.

        The text is padded at both ends so that even a single token has an anchor; positions can therefore be
        negative. A null text, or one with no tokens, has no anchors.
        """
        pad_length = self.k - 1
        padding = array_repeat(lit(0).cast("bigint"), pad_length)
        tokens = transform(
            matches(coalesce(text, lit("")), self.token), lambda token: xxhash64(token)
        )

        def select_anchors(padded: Column) -> Column:
            def build_anchor(start: Column) -> Column:
                kgram = F.slice(padded, start + 1, self.k)
                return struct(
                    xxhash64(kgram).alias("hash"),
                    (start - pad_length).alias("position"),
                )

            starts = index_range(
                when(size(padded) > 2 * pad_length, size(padded) - self.s + 1)
            )
            sgram_hashes = transform(
                starts,
                lambda start: xxhash64(*[padded[start + i] for i in range(self.s)]),
            )
            return transform(let(sgram_hashes, self._closed_starts), build_anchor)

        return let(concat(padding, tokens, padding), select_anchors)

    def _closed_starts(self, hashes: Column) -> Column:
        """Return the start indices of the closed syncmers, given the s-gram ``hashes`` at every position."""
        last = self.k - self.s

        def is_closed(start: Column) -> Column:
            return least(hashes[start], hashes[start + last]) == array_min(
                F.slice(hashes, start + 1, last + 1)
            )

        return F.filter(index_range(size(hashes) - last), is_closed)

    def shared_passages(self, anchors: Column, other_anchors: Column) -> Column:
        """Find passages shared by two texts: ``start`` in the first, ``other_start`` in the second, and ``n_tokens``.

        Each anchor is matched to the other text's anchor with the same hash; if there are several, to the first at
        or after its position, falling back to the last. A passage is a chain of overlapping matches with the same
        offset. Passages at the boundaries of both texts include some padding.
        """

        def match(by_hash: Column, anchor: Column) -> Column:
            def position_at(i: Column) -> Column:
                return when(
                    get(by_hash, i)["hash"] == anchor["hash"], by_hash[i]["position"]
                )

            other_position = let(
                count_below(by_hash, anchor),
                lambda i: coalesce(position_at(i), position_at(i - 1)),
            )
            return struct(
                anchor["position"].alias("position"),
                (other_position - anchor["position"]).alias("shift"),
            )

        def merge_matches(pairs: Column) -> Column:
            def find_boundaries(step: int) -> Column:
                def is_linked(pair: Column, other: Column) -> Column:
                    return (pair["shift"] == other["shift"]) & (
                        F.abs(pair["position"] - other["position"]) <= self.k
                    )

                return F.filter(
                    pairs,
                    lambda pair, i: ~coalesce(
                        is_linked(pair, get(pairs, i + step)), lit(False)
                    ),
                )

            def build_passage(first: Column, last: Column) -> Column:
                return struct(
                    first["position"].alias("start"),
                    (first["position"] + first["shift"]).alias("other_start"),
                    (last["position"] - first["position"] + self.k).alias("n_tokens"),
                )

            return zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

        matched = let(
            sort_array(other_anchors),
            lambda by_hash: transform(anchors, lambda anchor: match(by_hash, anchor)),
        )
        return let(
            F.filter(matched, lambda pair: isnotnull(pair["shift"])), merge_matches
        )


def anchor_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' distinct anchor hashes, ignoring position; 1 if both are empty."""
    left = anchors["hash"]
    right = other_anchors["hash"]
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def to_fingerprint(anchors: Column) -> Column:
    """Serialize anchors as space-separated ``position:hash`` entries, with the hash in hexadecimal."""
    return array_join(
        transform(anchors, lambda a: concat_ws(":", a["position"], F.hex(a["hash"]))),
        " ",
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse the output of ``to_fingerprint`` back into anchors."""

    def parse_anchor(entry: Column) -> Column:
        hash_value = conv(substring_index(entry, ":", -1), 16, -10).cast("bigint")
        return struct(
            hash_value.alias("hash"),
            substring_index(entry, ":", 1).cast("int").alias("position"),
        )

    return transform(matches(fingerprint, r"\S+"), parse_anchor)


def with_fingerprints(
    docs: DataFrame, scheme: Syncmers = Syncmers(), prefix: str = ""
) -> DataFrame:
    """Add the ``anchors`` and serialized ``fingerprint`` of each ``text``; ``prefix`` applies to all three columns.

    Each result depends only on its row's text, so identical texts get identical fingerprints and no shuffle is
    needed. Null, empty and blank texts get an empty fingerprint.
    """
    anchors_col = f"{prefix}anchors"
    docs_with_anchors = docs.withColumn(
        anchors_col, scheme.anchors(col(f"{prefix}text"))
    )
    return docs_with_anchors.withColumn(
        f"{prefix}fingerprint", to_fingerprint(col(anchors_col))
    )
