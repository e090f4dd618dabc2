"""Tests for closed syncmers against a reference implementation, and for the properties they guarantee."""

from __future__ import annotations

import struct

import xxhash
from pyspark.sql.functions import col

from tallybook.llm.syncmers import (
    Syncmers,
    from_fingerprint,
    anchor_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    with_edge_case_rows,
)


def spark_hash(values):
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value if isinstance(value, bytes) else struct.pack("<q", value), state
        )
    return state - (state >> 63 << 64)


def reference_anchors(text, k=8, s=2):
    words = [word.decode() for word in (text or "").encode().split()]
    tokens = [
        spark_hash([word[i : i + 24].encode()])
        for word in words
        for i in range(0, len(word), 24)
    ]
    padded = [0] * (k - 1) + tokens + [0] * (k - 1) if tokens else []
    for start in range(len(padded) - k + 1):
        kmer = padded[start : start + k]
        smer_hashes = [spark_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield spark_hash(kmer), start - (k - 1)


def test_anchors_match_reference_and_round_trip_through_fingerprint(spark):
    rows = with_edge_case_rows(generate_text(n, n * n) for n in range(1, 20))
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows))
    )
    result = fingerprinted_df.withColumn(
        "restored", from_fingerprint(col("fingerprint"))
    ).collect()
    assert (
        len(result) == len(rows)
        and preserves_conflicting_columns(result)
        and not uses_python_udf(fingerprinted_df)
    )
    for row in result:
        assert row.anchors == row.restored == list(reference_anchors(row.text))
        assert all(
            0 < current.position - previous.position <= 6
            for previous, current in zip(row.anchors, row.anchors[1:])
        )


def test_locates_shared_passage_regardless_of_context(spark):
    passage = generate_text("shared", 60)
    syncmers = Syncmers()
    pairs = [
        (
            f"{generate_text(1, 40)} {passage} {generate_text(2, 30)}",
            f"{generate_text(3, 15)} {passage} {generate_text(4, 9)}",
        )
    ]
    pairs += [
        (passage, passage),
        (generate_text(5, 50), generate_text(6, 50)),
        (None, ""),
        (None, "word"),
    ]
    a = syncmers.anchors(col("a"))
    b = syncmers.anchors(col("b"))
    anchors_df = spark.createDataFrame(pairs, "a string, b string").select(
        a.alias("a"), b.alias("b")
    )
    result = anchors_df.select(
        anchor_similarity(anchors_df.a, anchors_df.b),
        syncmers.shared_passages(anchors_df.a, anchors_df.b),
    ).collect()
    partial_similarity, (match,) = result[0]
    assert 0.15 < partial_similarity < 0.5
    assert (
        match.start - match.other_start == 25
        and 40 <= match.start < 46
        and 94 < match.start + match.n_tokens <= 101
    )
    assert [(similarity, len(passages)) for similarity, passages in result[1:]] == [
        (1.0, 1),
        (0.0, 0),
        (1.0, 0),
        (0.0, 0),
    ]


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
