"""Tests that validate edit-distance fuzzy matching against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallybook.books import InventoryReports
from tallybook.operators import matching, quality
from tallybook.scale.similarity import generate_candidate_pairs, fuzzy_join
from tests.helpers import to_multiset


def distance(a: str, b: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance, or ``max_distance + 1`` if it exceeds ``max_distance``."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or max_distance == 0:
        return min(max(len(a), len(b)), max_distance + 1)
    return 1 + min(
        distance(x, y, max_distance - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def test_fuzzy_join_finds_all_matches_at_any_string_length(spark):
    rng, alphabet = random.Random(0), "abé🌿"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    reference_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(50), 500, 3000]
    }
    query_names = {
        add_typos(text) for text in sorted(reference_names) for _ in range(8)
    }
    matches_df = fuzzy_join(
        spark.createDataFrame([(text,) for text in query_names], "typed string"),
        spark.createDataFrame([(text,) for text in reference_names], "known string"),
    )
    assert to_multiset(matches_df) == to_multiset(
        (a, b, distance(a, b))
        for a in query_names
        for b in reference_names
        if distance(a, b) <= 2
    )


@pytest.mark.parametrize("inputs", ["sample_inputs", "messy_inputs"])
def test_product_suggestions_match_brute_force(request, spark, inputs):
    reports = InventoryReports(spark, request.getfixturevalue(inputs))
    unmapped_lines = quality.find_unmapped_lines(
        reports.open_orders, reports["customer_skus"]
    ).collect()
    name_counts = Counter(
        row.product_name.lower()
        for row in unmapped_lines
        if row.product_name is not None
    )
    forecast_products = [
        (name.lower(), gtin)
        for gtin, name, _ in reports["forecast"].collect()
        if None not in (gtin, name)
    ]
    expected = []
    for name, line_count in name_counts.items():
        edit_distance, gtin = min(
            (distance(name, candidate), gtin) for candidate, gtin in forecast_products
        )
        expected.append(
            (
                name,
                line_count,
                *((gtin, edit_distance) if edit_distance <= 2 else (None, None)),
            )
        )

    suggestions_df = matching.suggest_order_products(
        reports.open_orders, reports["customer_skus"], reports["forecast"]
    )
    assert to_multiset(suggestions_df) == to_multiset(expected)


def test_candidate_pairs_are_pruned_for_names_with_common_prefix(spark):
    rng = random.Random(1)
    prefix = "a long and always equal description of a product, of its size and its packing, "
    codes = ["".join(rng.choices("abcdefgh0123456789", k=8)) for _ in range(300)]
    mistyped_codes = [
        code[:index] + "x" + code[index + 2 :]
        for code in codes[:40]
        for index in [rng.randrange(8)]
    ]
    query_df = spark.createDataFrame(
        [(prefix + code,) for code in mistyped_codes], "typed string"
    )
    reference_df = spark.createDataFrame(
        [(prefix + code,) for code in codes], "known string"
    )
    candidates = to_multiset(generate_candidate_pairs(query_df, reference_df))
    assert {
        (prefix + a, prefix + b)
        for a in mistyped_codes
        for b in codes
        if distance(a, b) <= 2
    } <= candidates.keys()
    assert len(candidates) < 3 * len(mistyped_codes)
