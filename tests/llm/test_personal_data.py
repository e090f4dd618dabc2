"""Tests for PII redaction and revealing-term detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest

from tallybook.llm.personal_data import (
    ENTITY_TYPES,
    RedactionPolicy,
    entity_type_from_phrases,
    find_revealing_terms,
    sanitize,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_pii_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, is_valid) in enumerate(REFERENCE_PII_RULES)
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_entity_spans_match_reference_regexes(spark):
    fragments = "a@b.c _x@y-1.z. @ 10.0.0.255 1.2.3.256 0001.2.3.4 4111-1111-1111-1111 000000 +1(555)010-9999".split()
    fragments += "+.-7é😀"
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(1, 200)))
        for _ in range(200)
    ]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 50_000 + "c",
        " ".join(f"u{n}@h.org" for n in range(5_000)),
    ]
    result = sanitize(
        with_conflicting_columns(documents(spark, with_edge_case_rows(texts)))
    ).collect()
    assert len(result) == len(
        with_edge_case_rows(texts)
    ) and preserves_conflicting_columns(result)
    for row in result:
        text = row.text or ""
        expected_parts = []
        offset = 0
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.kind != "term"
        ] == reference_pii_spans(text)
        for span in row.spans:
            assert text[span.start : span.end] == span.value
            if span.end > offset:
                expected_parts = [
                    *expected_parts,
                    text[offset : span.start],
                    span.replacement,
                ]
                offset = span.end
        assert row.sanitized == "".join(expected_parts) + text[offset:]
    assert {span.kind for row in result for span in row.spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def make_identifying_corpus():
    revealing_texts = [
        f"{generate_text(n, 3)} write Quillon Xanthe at q@mail.test {generate_text(-n, 3)}"
        for n in range(1, 9)
    ]
    duplicate_texts = ["Zorvath has the address 10.1.2.3"] * 6
    background_texts = [
        f"write quite {generate_text(('other', n), 30)}" for n in range(200)
    ]
    return list(
        enumerate(
            [
                *revealing_texts,
                "I met QUILLON today",
                *duplicate_texts,
                *background_texts,
            ]
        )
    )


def test_revealing_terms_are_generalised_or_removed(session):
    rows = make_identifying_corpus()
    result = {row.doc_id: row for row in sanitize(documents(session, rows)).collect()}
    assert (
        result[0].sanitized
        == f"{generate_text(1, 3)} write qu* [REMOVED] [REMOVED] [EMAIL] {generate_text(-1, 3)}"
    )
    assert result[8].sanitized == "I met qu* today"
    assert result[9].sanitized == "Zorvath has the address [IP]"
    assert all(
        result[doc_id].sanitized == text and not result[doc_id].spans
        for doc_id, text in rows[15:]
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = make_identifying_corpus()
    disclosure_by_term = {
        row.term: row.disclosure
        for row in find_revealing_terms(documents(spark, rows)).collect()
    }
    quillon_disclosure = math.log((8 / 9) / (8 / len(rows))) / math.log(len(rows) / 8)
    assert disclosure_by_term == pytest.approx(
        {"quillon": quillon_disclosure, "xanthe": 1.0, "at": 1.0}
    )


def test_distant_terms_and_identical_signatures_are_revealing(spark):
    # The names, addresses and signature are synthetic.
    padding = "and so on " * 10
    distant_texts = [f"Quillon {generate_text(n, 40)} q@mail.test" for n in range(3)]
    signed_texts = [
        f"{generate_text(n, 40)} {padding} Zorvath z@mail.test" for n in range(3, 6)
    ]
    background_texts = [
        f"{padding} {generate_text(('other', n), 30)}" for n in range(50)
    ]
    result = find_revealing_terms(
        documents(spark, enumerate([*distant_texts, *signed_texts, *background_texts]))
    ).collect()
    assert {row.term: row.disclosure for row in result} == {
        "quillon": 1.0,
        "zorvath": 1.0,
    }


def test_redacts_custom_phrases(spark):
    policy = RedactionPolicy(
        kinds=[
            *ENTITY_TYPES,
            entity_type_from_phrases("illness", ["grey fever", "grey"]),
        ]
    )
    (row,) = sanitize(
        documents(spark, [(1, "Grey Fever, not greyish")]), policy
    ).collect()
    assert row.sanitized == "[ILLNESS], not greyish"


def test_handles_empty_input(spark):
    assert sanitize(documents(spark, [])).collect() == []
