"""Tests for benchmark contamination detection, checked against a brute-force sliding-window search."""

from __future__ import annotations

import math
import random
import re

import pytest

from tallybook.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, min_containment):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
            if set(item_words) & set(words)
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(min_containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    ("name", "share"), [("spark", 1.0), ("cramped_spark", 1.0), ("spark", 0.5)]
)
def test_matches_brute_force(request, name, share):
    session = request.getfixturevalue(name)
    rng = random.Random(5)
    items = [
        (n, generate_text(("item", n), size))
        for n, size in enumerate([1, 2, 3, 4, 9, 10, 11, 25])
    ]
    items += [
        (10, items[7][1]),
        (7, "É a " * 8),
        items[5],
        (None, generate_text("unnamed", 12)),
        (11, None),
        (12, "?!"),
    ]

    def sample_noisy_excerpt():
        words = (rng.choice(items)[1] or "").split()[
            rng.randint(0, 1) : rng.randint(8, 30)
        ]
        return rng.choice([" ", ", ", "_"]).join(
            rng.choices([w, w.title(), "x"], [20, 9, 1])[0] for w in words
        )

    rows = with_edge_case_rows(
        f"{generate_text(n, n % 4)} {sample_noisy_excerpt()} {generate_text(-n, n % 3)} {sample_noisy_excerpt()}"
        for n in range(120)
    )
    docs = with_conflicting_columns(documents(session, rows))
    result = find_contamination(
        docs, make_benchmark_df(session, items), min_containment=share
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        assert (row.n_words, row.hit_words, row.item_ids) == reference_contamination(
            row.text, items, share
        )
    assert 30 < sum(bool(row.hit_words) for row in result) < 120


def test_drops_contaminated_rows(spark):
    item_text = generate_text("item", 15)
    rows = [
        (1, f"Look: {item_text}"),
        (1, "clean"),
        (None, item_text),
        (2, None),
        (2, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark, [(1, item_text)])
    )
    assert sorted(clean_df.collect()) == [rows[1], *rows[3:]]


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    empty_benchmark_result = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert empty_benchmark_result.collect() == [(1, "a b", 2, [], [])]
