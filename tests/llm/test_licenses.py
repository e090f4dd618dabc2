"""Tests for license scanning, using handwritten cases and a brute-force comparison of every window and template."""

from __future__ import annotations

import random
import re

import pytest

from tallybook.llm.license_texts import TEMPLATES
from tallybook.llm.licenses import LshBanding, scan_licenses
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def max_containment(text, template):
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    window_size = -(-6 * len(template_shingles) // 5)
    template_set = set(template_shingles)
    overlaps = (
        len(template_set.intersection(text_shingles[i : i + window_size]))
        for i in range(len(text_shingles))
        if text_shingles[i] in template_set
    )
    return max(overlaps, default=0) / len(template_set)


def test_matches_brute_force_on_reworded_notices(session):
    rng = random.Random(3)
    templates = [
        (f"L{size}", generate_text(("notice", size), size))
        for size in (3, 4, 7, 12, 30, 90)
    ]

    def apply_random_edits(text):
        edited_words = (
            rng.choices([word, "", f"{word} extra", "other"], [60, 1, 1, 1])[0]
            for word in text.split()
        )
        return " ".join(edited_words).title()

    texts = [
        f"{generate_text(n, n % 23)}. {apply_random_edits(templates[n % 6][1])}, {generate_text(-n, n % 5)}"
        for n in range(180)
    ]
    edge_case_templates = [
        templates[0],
        (None, "a b c"),
        ("short", "a b"),
        ("none", None),
    ]
    templates_df = session.createDataFrame(
        templates + edge_case_templates, "license string, text string"
    )
    result = scan_licenses(
        with_conflicting_columns(documents(session, with_edge_case_rows(texts))),
        templates_df,
    ).collect()
    assert len(result) == len(
        with_edge_case_rows(texts)
    ) and preserves_conflicting_columns(result)
    for row in result:
        expected = {
            name: containment
            for name, text in templates
            if (containment := max_containment(row.text, text)) >= 0.8
        }
        assert {
            match.license: match.containment for match in row.matches
        } == pytest.approx(expected)
    assert 100 < sum(bool(row.licenses) for row in result) < 180


def test_each_builtin_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, 20 + n)}\n{text}\n{generate_text(-n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in result] == [[name] for name, _ in TEMPLATES]
    assert [tuple(match) for match in result[0].matches] == [
        (20, 23, TEMPLATES[0][0], 1.0)
    ]


def test_reports_every_occurrence_of_a_notice(spark):
    notice = generate_text("notice", 52)
    reworded = " ".join(
        "other" if n == 3 else word for n, word in enumerate(notice.split())
    )
    texts = [
        f"{notice} {generate_text(1, 300)} {notice} {notice}",
        f"{reworded} {notice}",
    ]
    templates_df = spark.createDataFrame([("L", notice)], "license string, text string")
    result = (
        scan_licenses(documents(spark, enumerate(texts)), templates_df)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(match.start, match.end, match.containment) for match in row.matches]
        for row in result
    ]
    assert actual == [
        [(0, 52, 1.0), (352, 404, 1.0), (404, 456, 1.0)],
        [(0, 52, 0.94), (52, 104, 1.0)],
    ]


def test_detects_notice_after_longer_notice_that_contains_it(spark):
    bsd_2_clause, bsd_3_clause = (
        max((text for name, text in TEMPLATES if name == f"BSD-{n}-Clause"), key=len)
        for n in (2, 3)
    )
    (row,) = scan_licenses(
        documents(
            spark, [(1, f"{bsd_3_clause}\n{generate_text(1, 300)}\n{bsd_2_clause}")]
        )
    ).collect()
    assert [match.license for match in row.matches] == ["BSD-3-Clause", "BSD-2-Clause"]


@pytest.mark.parametrize(
    "banding", [LshBanding(), LshBanding(width=4, rows=2, miss_rate=0.01)]
)
def test_lsh_banding_meets_target_miss_rate(banding):
    assert banding.collision_probability(1 / banding.width) >= 1 - banding.miss_rate


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
