"""Detect and redact personal data (PII), along with other terms that could disclose it.

Protected entities are detected with regular expressions. Masking them is not enough when a name or street always
co-occurs with one. Following C-sanitisation (Sánchez and Batet, 2016), a term discloses an entity to the degree
that their pointwise mutual information in the corpus approaches the entity's own information content.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallybook.llm.arrays import (
    ascii_char_class,
    chunk_text,
    count_below,
    cut,
    let,
    find_match_spans,
    matches,
    running,
)
from tallybook.llm.frames import (
    join_on_doc_key,
    broadcast_join_if_small,
    stored,
    select_texts,
    unwrap_rows,
    wrap_rows,
    wrapped_text,
)
from tallybook.scale.joins import lookup

# A run of letters and digits.
TERM_PATTERN = r"\p{LD}+"
STEM_SUFFIX = "*"
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, value string, replacement string>>"


@dataclass(frozen=True)
class EntityType:
    """A protected entity type: matches of ``pattern`` that pass ``is_valid``. The ``clue`` regex prefilters texts."""

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_digits = transform(matches(reverse(value), r"\d"), apply_luhn_weight)
    return F.length(_extract_digits(value)).between(12, 19) & (
        aggregate(luhn_digits, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_CHAR = ascii_char_class(string.ascii_letters + string.digits + "._%+-")
_HOSTNAME_CHAR = ascii_char_class(string.ascii_letters + string.digits + "-")
# The patterns use possessive quantifiers and match only from the start of a run or the end of the previous match.
# They find the same matches as their backtracking equivalents, but in linear time and without deep recursion.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_HOSTNAME_CHAR}++(?:\.{_HOSTNAME_CHAR}++)++",
    ),
    EntityType("ip", r"\.\d", r"(?<!\d)\d++\.\d++\.\d++\.\d++", _is_ip_address),
    EntityType("card", r"\d", r"\d(?:[ -]?\d)++", _is_card_number),
    EntityType("phone", r"\+\d", r"\+\d[ ().0-9-]+\d", _is_phone_number),
)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Build an entity type that matches known phrases, such as names or diagnoses, as case-insensitive whole words."""
    alternation = (
        "|".join(
            re.escape(phrase)
            for phrase in sorted(phrases, key=len, reverse=True)
            if phrase
        )
        or "(?!)"
    )
    pattern = rf"(?iu)(?<!\p{{LD}})(?:{alternation})(?!\p{{LD}})"
    return EntityType(name, pattern, pattern)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the thresholds for redacting terms that disclose them.

    A term co-occurs with an entity if both appear anywhere in the same document. The term is revealing if it appears
    outside the entity in at least ``min_texts`` distinct texts containing that entity (so that chance and exact
    duplicates do not count as evidence), and conveys at least the fraction ``max_disclosure`` of the entity's
    information content. It is then generalised to its first ``stem_chars`` characters, or removed if that prefix
    is also revealing.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    max_disclosure: float = 0.9
    min_texts: int = 3
    stem_chars: int = 2


def _make_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return struct(
        match["start"], lit(rank), match["end"], lit(kind), match["value"], replacement
    )


def find_entity_spans(
    text: Column, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> Column:
    """Find protected entity spans, sorted by start offset and then type order. Spans of different types may overlap."""

    def find_spans(rank: int, entity_type: EntityType) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: _make_span(
                match, rank, entity_type.name, lit(f"[{entity_type.name.upper()}]")
            ),
        )
        return when(text.rlike(entity_type.clue), spans.cast(SPANS_SCHEMA)).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    return sort_array(
        concat(
            *[
                find_spans(rank, entity_type)
                for rank, entity_type in enumerate(entity_types)
            ]
        )
    )


def _replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of the sorted spans with ``replace(span, length)``, skipping any part covered by an earlier span."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            cursor = coalesce(get(max_ends, i - 1), lit(0))
            start = greatest(cursor, span["start"])
            return when(
                span["end"] > cursor,
                concat(cut(chunks, cursor, start), replace(span, span["end"] - start)),
            )

        return concat_ws(
            "",
            transform(spans, render_segment),
            cut(chunks, element_at(max_ends, -1), F.length(text)),
        )

    running_max_ends = running(spans["end"], greatest)
    replaced = let(
        chunk_text(text),
        lambda chunks: let(
            running_max_ends, lambda max_ends: rebuild_text(chunks, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        transform(array_distinct(matches(text, TERM_PATTERN)), lambda term: lower(term))
    )


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_chars), lit(STEM_SUFFIX))


def _extract_terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    def append_stems(terms: Column) -> Column:
        return concat(
            terms, array_distinct(transform(terms, lambda term: _stem(term, policy)))
        )

    return let(_extract_terms(text), append_stems)


def _mask_spans(text: Column, spans: Column) -> Column:
    return _replace_spans(text, spans, lambda span, length: repeat(lit(" "), length))


def _hash_entity(span: Column) -> Column:
    return xxhash64(span["kind"], lower(span["value"]))


def _extract_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each distinct ``entity`` per input row, with the ``doc_key`` and a hash of the text as ``wording``."""
    entities = array_distinct(
        transform(find_entity_spans(col("text"), policy.kinds), _hash_entity)
    )
    hashed_texts = texts.withColumn("wording", xxhash64("text"))
    return hashed_texts.select("doc_key", "wording", explode(entities).alias("entity"))


def _build_entity_term_pairs(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Pair each ``entity`` with each ``term`` in its row. ``wording`` is null for terms only inside the entity."""
    text = col("text")
    entities_by_doc = mentions.groupBy("doc_key").agg(
        collect_set("entity").alias("entities")
    )
    annotated = join_on_doc_key(texts, entities_by_doc, how="inner").withColumns(
        {
            "spans": find_entity_spans(text, policy.kinds),
            "terms": _extract_terms_and_stems(text, policy),
            "hash": xxhash64(text),
        }
    )

    def split_by_location(context_terms: Column) -> Column:
        return array(
            struct(col("hash").alias("wording"), context_terms.alias("found")),
            struct(
                lit(None).cast("bigint").alias("wording"),
                array_except("terms", context_terms).alias("found"),
            ),
        )

    masked_text = let(
        F.filter("spans", lambda span: _hash_entity(span) == col("entity")),
        lambda spans: _mask_spans(text, spans),
    )
    return (
        annotated.withColumn("entity", explode("entities"))
        .select(
            "entity",
            inline(
                let(_extract_terms_and_stems(masked_text, policy), split_by_location)
            ),
        )
        .select("entity", "wording", explode("found").alias("term"))
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lowercase ``term`` that discloses a protected entity, with its ``disclosure`` and ``replacement``.

    Disclosure is log(p(entity | term) / p(entity)) / -log p(entity), maximised over entities: 1 if the term implies
    the entity, and 0 if they are independent. Probabilities are fractions of all rows. An entity that appears in
    every row carries no information, so no term discloses it.
    """
    texts = select_texts(docs)
    mentions = stored(_extract_mentions(texts, policy))
    n_texts = count_distinct("wording").alias("n_texts")
    has_min_support = col("n_texts") >= policy.min_texts
    # A pair cannot appear in more texts than its entity, so pruning rare entities skips pairing for most documents.
    entity_counts = stored(
        mentions.groupBy("entity")
        .agg(count("*").alias("with_entity"), n_texts)
        .filter(has_min_support)
        .drop("n_texts")
    )
    pair_counts = (
        _build_entity_term_pairs(
            texts, lookup(mentions, entity_counts, "entity", how="inner"), policy
        )
        .groupBy("entity", "term")
        .agg(count("*").alias("with_both"), n_texts)
        .filter(has_min_support)
    )
    term_counts = (
        texts.select(
            explode(_extract_terms_and_stems(col("text"), policy)).alias("term")
        )
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    information = log(lit(docs.count()) / col("with_entity"))
    conditional_information = log(greatest("with_term", "with_both") / col("with_both"))
    revealing_terms = stored(
        lookup(
            lookup(pair_counts, entity_counts, "entity", how="inner"),
            term_counts,
            "term",
            how="inner",
        )
        .groupBy("term")
        .agg(
            F.max(1 - try_divide(conditional_information, information)).alias(
                "disclosure"
            )
        )
        .filter(col("disclosure") >= policy.max_disclosure)
    )
    is_stem = col("term").endswith(STEM_SUFFIX)
    terms = revealing_terms.filter(~is_stem).withColumn(
        "stem", _stem(col("term"), policy)
    )
    stems = revealing_terms.filter(is_stem).select(
        col("term").alias("stem"), lit(REDACTION_PLACEHOLDER).alias("removal")
    )
    return lookup(terms, stems, "stem").select(
        "term", "disclosure", coalesce("removal", "stem").alias("replacement")
    )


def _find_term_spans(text: Column, revealing_terms: Column, rank: int) -> Column:
    """Find the spans in ``text`` that match ``revealing_terms``, a sorted array of (term, replacement) structs."""

    def match_to_span(match: Column) -> Column:
        def look_up_term(term: Column) -> Column:
            candidate = get(
                revealing_terms,
                count_below(revealing_terms, term, lambda entry: entry["term"]),
            )
            return let(
                candidate,
                lambda e: when(
                    e["term"] == term, _make_span(match, rank, "term", e["replacement"])
                ),
            )

        return let(lower(match["value"]), look_up_term)

    return array_compact(
        transform(find_match_spans(text, TERM_PATTERN), match_to_span)
    ).cast(SPANS_SCHEMA)


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add the ``spans`` of personal data in each text, and the redacted text as ``sanitized``.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, the matched ``value`` and its
    ``replacement``. In addition to entities, every occurrence of a term from ``find_revealing_terms`` is a span of
    kind ``term``, even in documents that do not mention the entity. Spans with the same start follow the order of
    ``policy.kinds``. Null text is treated as empty and has no spans. Duplicate rows get the same result.
    """
    terms = select_texts(docs).select(
        "doc_key", explode(_extract_terms(col("text"))).alias("term")
    )
    revealing_terms_by_doc = (
        broadcast_join_if_small(
            terms, stored(find_revealing_terms(docs, policy).drop("disclosure")), "term"
        )
        .groupBy("doc_key")
        .agg(sort_array(collect_set(struct("term", "replacement"))).alias("revealing"))
    )
    text = wrapped_text()

    def add_term_spans(entity_spans: Column) -> Column:
        masked_text = _mask_spans(text, entity_spans)
        term_spans = let(
            masked_text,
            lambda masked: _find_term_spans(
                masked, col("revealing"), len(policy.kinds)
            ),
        )
        return when(isnull("revealing"), entity_spans).otherwise(
            sort_array(concat(entity_spans, term_spans))
        )

    annotated = join_on_doc_key(wrap_rows(docs), revealing_terms_by_doc)
    annotated = annotated.withColumn(
        "spans", let(find_entity_spans(text, policy.kinds), add_term_spans)
    )
    spans = col("spans")
    return unwrap_rows(
        annotated,
        spans=spans,
        sanitized=_replace_spans(text, spans, lambda span, length: span["replacement"]),
    )
