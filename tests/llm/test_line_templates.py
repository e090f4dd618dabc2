"""Tests for boilerplate line removal, using handwritten cases and a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallybook.llm import line_templates
from tallybook.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tallybook.session import get_shared_dir
from tallybook.sources.folders import Folder
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_dedup(rows, keep_first):
    def parse_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return (len(tokens), *masked[:2]), tuple(
            masked if set(masked) - {"<*>"} else tokens
        )

    lines_by_doc = {
        row: [parse_line(line) for line in (row[1] or "").split("\n")] for row in rows
    }
    distinct_doc_lines = [
        line for doc_lines in lines_by_doc.values() for line in set(doc_lines)
    ]
    support = Counter(
        (leaf, *indexed_token)
        for leaf, tokens in distinct_doc_lines
        for indexed_token in enumerate(tokens)
    )

    def get_min_matches(tokens):
        return math.ceil(Fraction(7, 10) * len(tokens))

    def get_constant_tokens(leaf, tokens):
        counts = [
            support[(leaf, *indexed_token)] for indexed_token in enumerate(tokens)
        ]
        baseline_support = (
            sorted(counts, reverse=True)[get_min_matches(tokens) - 1] if counts else 0
        )
        return {
            indexed_token
            for indexed_token, n in zip(enumerate(tokens), counts)
            if n >= 2 and 2 * n > baseline_support >= 2
        }

    def build_template(leaf, tokens):
        constant_tokens = get_constant_tokens(leaf, tokens)
        return (
            " ".join(
                indexed_token[1] if indexed_token in constant_tokens else "<*>"
                for indexed_token in enumerate(tokens)
            )
            if constant_tokens
            else None
        )

    def doc_sort_key(row):
        return row[0] is None, row[0] or 0

    def group_docs_by_template(*template_fns):
        groups = defaultdict(set)
        for row, doc_lines in lines_by_doc.items():
            for template in (
                template_fn(*line) for line in doc_lines for template_fn in template_fns
            ):
                groups[template].add(row)
        return groups

    def template_sort_key(template):
        return (
            len(docs_by_candidate[template]) < 2,
            min(map(doc_sort_key, docs_by_candidate[template])),
            hashlib.md5(template.encode()).digest(),
        )

    def find_best_template(leaf, tokens):
        indexed_tokens = set(enumerate(tokens))
        leaf_lines = {
            line
            for line in distinct_doc_lines
            if line[0] == leaf and build_template(*line)
        }
        candidates = (
            build_template(*line)
            for line in leaf_lines
            if len(get_constant_tokens(*line) & indexed_tokens)
            >= get_min_matches(tokens)
        )
        return min(candidates, key=template_sort_key, default=None)

    docs_by_candidate = group_docs_by_template(build_template)
    docs_by_template = group_docs_by_template(build_template, find_best_template)

    def clean_document(row):
        def should_keep(line):
            matching_docs = (
                docs_by_template[find_best_template(*line)]
                if find_best_template(*line)
                else ()
            )
            return (
                len(matching_docs) < 2
                or keep_first
                and row == min(matching_docs, key=doc_sort_key)
            )

        kept_lines = [
            text
            for text, line in zip((row[1] or "").split("\n"), lines_by_doc[row])
            if should_keep(line)
        ]
        return (
            row[0],
            row[1] and "\n".join(kept_lines),
            len(lines_by_doc[row]) - len(kept_lines),
        )

    return Counter(map(clean_document, rows))


@pytest.mark.parametrize(
    ("name", "keep_first"), [("spark", False), ("cramped_spark", True)]
)
def test_matches_reference_implementation(request, name, keep_first):
    rng = random.Random(1)
    tokens = "a a a a b b c d e f g 7 8".split()
    texts = [
        "\n".join(" ".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(8))
        for _ in range(80)
    ]
    rows = with_edge_case_rows(texts)
    docs = with_conflicting_columns(documents(request.getfixturevalue(name), rows))
    result = drop_recurring_lines(docs, keep_first=keep_first).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_dropped) for row in result
    ) == reference_dedup(rows, keep_first)
    assert 100 < sum(row.n_dropped for row in result) < 500
    assert preserves_conflicting_columns(result)


def test_masks_variable_fields_and_ignores_non_recurring_lines(spark):
    texts = [
        f"{generate_text(name, 40)}\n\nPosted by {name} on 2024-0{n}-01 in the news\n{n} {n + 5}.5\n{name} again\n{name} again"
        for n, name in enumerate(["ann", "bo", "cy", "di"])
    ]
    actual = (
        find_recurring_lines(documents(spark, enumerate(texts)))
        .drop("doc_key")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, 2, "Posted by <*> on <*> in the news", 4, n == 0) for n in range(4)
    ]


@pytest.mark.parametrize(("n_lines", "keep_first"), [(1, False), (10, True)])
def test_drops_passage_shared_by_only_two_documents(spark, n_lines, keep_first):
    passage = "\n".join(
        generate_text(("passage", n), 60 // n_lines) for n in range(n_lines)
    )
    texts = [
        f"{generate_text(0, 200)}\n{passage}",
        f"{passage}\n{generate_text(1, 200)}",
        generate_text(2, 60),
    ]
    result = drop_recurring_lines(
        documents(spark, enumerate(texts)), keep_first=keep_first
    ).orderBy("doc_id")
    expected_first = texts[0] if keep_first else generate_text(0, 200)
    assert [row.text for row in result.collect()] == [
        expected_first,
        generate_text(1, 200),
        texts[2],
    ]


def replace_words(line, *positions):
    """Build a synthetic variant of ``line`` by uppercasing the words at the given positions."""
    return " ".join(
        word.upper() if n in positions else word for n, word in enumerate(line.split())
    )


def test_merges_rare_variants_into_similar_template(spark):
    common = generate_text("common", 50)
    rare = generate_text("rare", 50)
    variants = [
        replace_words(common, 20),
        replace_words(common, *range(35, 50)),
        replace_words(common, *range(2, 18)),
    ]
    texts = [
        *[common] * 4,
        *variants,
        rare,
        replace_words(rare, *range(10, 20)),
        replace_words(rare, *range(20, 30)),
    ]
    actual = (
        find_recurring_lines(documents(spark, enumerate(texts)))
        .drop("doc_key", "line_no")
        .collect()
    )
    expected = [(n, common, 6, n == 0) for n in range(6)] + [
        (n, rare, 3, n == 7) for n in (7, 8, 9)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_exact_duplicate_lines_are_not_stored_per_token(spark):
    texts = [generate_text(n // 2, 1000) for n in range(200)]
    scratch_dir = Folder(spark, get_shared_dir(spark))
    bytes_before = scratch_dir.total_bytes()
    actual = (
        find_recurring_lines(documents(spark, enumerate(texts)))
        .drop("doc_key", "line_no")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, text, 2, n % 2 == 0) for n, text in enumerate(texts)
    ]
    assert scratch_dir.total_bytes() - bytes_before < sum(map(len, texts))


@pytest.mark.parametrize("rate", [0.0, 1.0])
def test_templates_are_independent_of_whitespace_and_sample_rate(
    spark, monkeypatch, rate
):
    monkeypatch.setattr(line_templates, "SAMPLE_RATE", rate)
    # The URL and email address are synthetic.
    texts = [
        "see x://a now",
        " \t\r\n\tsee  a@b\x0b\x0cnow \r",
        "see\u00a07 now",
        "1  2",
        "1 2 ",
        "1 3",
    ]
    actual = (
        find_recurring_lines(documents(spark, enumerate(texts)))
        .select("doc_id", "line_no", "template")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, 0, "see <*> now"),
        (1, 1, "see <*> now"),
        (3, 0, "1 2"),
        (4, 0, "1 2"),
    ]


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
