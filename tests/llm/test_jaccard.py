"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tallybook.llm import jaccard
from tallybook.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def reference_jaccard_matches(rows, n_words, threshold):
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), label in zip(rows, labels)
            if label == row_label and doc_id is not None
        ]
        for row_label in labels
    ]
    return Counter(
        (*row, len(row_shingles), min(members, default=None))
        for row, row_shingles, members in zip(rows, shingle_sets, member_ids)
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) or 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["one", "two"], k=rng.randint(0, 1)
        )
    return " ".join(words)


@pytest.mark.parametrize(
    ("name", "n_words", "threshold"),
    [("spark", 4, 0.85), ("cramped_spark", 5, 0.8), ("spark", 1, 0.9)],
)
def test_matches_brute_force(request, monkeypatch, name, n_words, threshold):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 8)
    rng = random.Random(n_words)
    texts = [
        generate_text(n, size)
        for n, size in enumerate([60, 2, 3, 4, 5, 12, 20, 30, 40, 60, 100, 400])
    ]
    for _ in range(350):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 3)))
    rows = with_edge_case_rows(
        [
            *texts,
            texts[0].replace("a", "A").replace(" ", "\t\n"),
            "Ñ b",
            "ñ b",
            "",
            None,
        ]
    )
    docs = with_conflicting_columns(documents(request.getfixturevalue(name), rows))
    result = find_near_duplicate_groups(docs, n_words, threshold).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_shingles, row.component_id) for row in result
    )
    assert actual == reference_jaccard_matches(rows, n_words, threshold)
    assert preserves_conflicting_columns(result)


def test_returns_each_similar_pair_of_distinct_texts_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 8)
    rng = random.Random(0)
    texts = sorted(
        {
            apply_random_edits(generate_text(n % 3, 70), rng, rng.randint(0, 2))
            for n in range(150)
        }
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    actual = find_similar_pairs(
        documents(spark, enumerate([*texts, *texts, None, "", " "]))
    ).collect()
    assert sorted((*sorted(row[:2]), row.similarity) for row in actual) == [
        row for row in similarities if row[2] >= 0.8
    ]
    assert len(actual) > 100


def test_large_group_verifies_few_candidate_pairs_without_duplicates(
    spark, monkeypatch
):
    candidate_pairs = []
    original_verify = jaccard._verified

    def record_and_verify(pairs, *args):
        candidate_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", record_and_verify)
    words = generate_text("base", 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]])
        for n in range(1500)
    ]
    result = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert {row.component_id for row in result.select("component_id").collect()} == {0}
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 10 * len(texts)


def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 24)
    other_text = generate_text(2, 100)
    # These contain exactly 80% and 75% of the original's 20 shingles.
    at_threshold = " ".join(text.split()[:20])
    below_threshold = " ".join(text.split()[5:])
    expected = [
        (3, at_threshold),
        (4, below_threshold),
        (7, other_text),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    rows = [
        *expected,
        (5, text),
        (None, text),
        (7, other_text),
        (11, other_text + " more"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted((row.doc_id, row.text) for row in result) == expected
    assert preserves_conflicting_columns(result)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
