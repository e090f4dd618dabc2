"""Detect license names and notices anywhere in a document, including slightly reworded ones.

A notice is only a small part of a document, so documents are split into overlapping windows. MinHash LSH retrieves
candidate templates for each window, and the surrounding passage is then verified with an exact comparison.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybook.llm.arrays import index_range, let, matches, ceil_fraction
from tallybook.llm.frames import (
    join_on_doc_key,
    broadcast_join_if_small,
    stored,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from tallybook.llm.license_texts import load_license_templates
from tallybook.scale.joins import lookup

SHINGLE_WORDS = 3
MATCHES_SCHEMA = "array<struct<start int, end int, license string, containment double>>"


@dataclass(frozen=True)
class LshBanding:
    """MinHash LSH parameters: windows of ``width`` shingles with 50% overlap, and ``rows`` MinHash values per band.

    Templates are windowed at every offset. Suppose a text contains two consecutive shingles of a template (true of
    any copy with over two thirds of its shingles), or the template's only shingle. Some text window and template
    window then share those shingles and have a Jaccard similarity of at least 1 / width. The number of bands is
    chosen so that such a pair fails to collide with probability at most ``miss_rate``. Longer notices yield many
    such pairs, with higher similarity. Each extra row reduces false positives but needs ``width`` times as many bands.
    """

    width: int = 8
    rows: int = 1
    miss_rate: float = 0.001

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.width**-self.rows)
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def _tokenize(text: Column) -> Column:
    return transform(matches(text, r"\p{LD}+"), lambda word: lower(word))


def _build_shingles(words: Column) -> Column:
    starts = index_range(size(words) - SHINGLE_WORDS + 1)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start + 1, SHINGLE_WORDS))
    )


def _compute_band_keys(
    texts: DataFrame, id_col: str, banding: LshBanding, stride: int
) -> DataFrame:
    """Compute a ``band_key`` per window and band, with the window's starting word offset as ``anchor``."""

    def build_windows(words: Column) -> Column:
        starts = index_range(size(words) - SHINGLE_WORDS + 1, stride)
        return transform(
            starts,
            lambda start: F.slice(words, start + 1, banding.width + SHINGLE_WORDS - 1),
        )

    def hash_shingle(offset: int) -> Column:
        """Hash the shingle at ``offset``. Short windows repeat their first shingle, leaving the MinHash unchanged."""
        start = when(size("window") >= offset + SHINGLE_WORDS, offset).otherwise(0)
        return F.hash(*[col("window")[start + i] for i in range(SHINGLE_WORDS)]).cast(
            "bigint"
        )

    # Each hash function multiplies the 32-bit shingle hash by its own odd multiplier, modulo 2 ** 32.
    rng = random.Random(0)
    factors = [
        [rng.randrange(1, 1 << 31, 2) for _ in range(banding.rows)]
        for _ in range(banding.bands)
    ]
    shingle_cols = [f"shingle_{offset}" for offset in range(banding.width)]
    minhashes = [
        least(
            *[
                (col(name) * col("factors")[row]).bitwiseAND(0xFFFFFFFF)
                for name in shingle_cols
            ]
        )
        for row in range(banding.rows)
    ]
    hashed_words = transform(_tokenize(col("text")), lambda word: F.hash(word))
    return (
        texts.select(
            id_col,
            posexplode(let(hashed_words, build_windows)).alias("window_no", "window"),
        )
        .select(
            id_col,
            "window_no",
            *[
                hash_shingle(offset).alias(name)
                for offset, name in enumerate(shingle_cols)
            ],
        )
        .select("*", posexplode(lit(factors)).alias("band", "factors"))
        .select(
            id_col,
            (col("window_no") * stride).alias("anchor"),
            xxhash64("band", *minhashes).alias("band_key"),
        )
    )


def _prepare_templates(templates: DataFrame, min_containment: float) -> DataFrame:
    """Return each template with its distinct shingles (``wanted``) and maximum match length in shingles (``span``)."""
    return (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("shingles", let(_tokenize(col("text")), _build_shingles))
        .filter(size("shingles") > 0)
        .select(
            xxhash64("license", "text").alias("template"),
            "license",
            "text",
            array_distinct("shingles").alias("wanted"),
            ceil_fraction(size("shingles"), round(2 - min_containment, 9)).alias(
                "span"
            ),
        )
    )


def _find_candidate_passages(
    docs: DataFrame, templates: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return the ``shingles`` around windows that collide with a ``template``, starting at word offset ``first``."""
    index = (
        _compute_band_keys(templates, "template", banding, stride=1)
        .select("template", "band_key")
        .distinct()
    )
    index = lookup(index, templates.select("template", "span"), "template", how="inner")
    texts = select_texts(docs)
    # Nearby windows share one passage, which covers every span that overlaps any of them.
    start = greatest(col("anchor") - col("anchor") % col("span") - col("span"), lit(0))
    length = 3 * col("span") + banding.width + SHINGLE_WORDS
    candidates = (
        broadcast_join_if_small(
            _compute_band_keys(texts, "doc_key", banding, banding.width // 2),
            stored(index),
            "band_key",
        )
        .groupBy("doc_key")
        .agg(
            collect_set(
                struct("template", start.alias("first"), length.alias("length"))
            ).alias("places")
        )
    )

    def extract_passage(words: Column, hit: Column) -> Column:
        shingles = let(F.slice(words, hit["first"] + 1, hit["length"]), _build_shingles)
        return struct(
            hit["template"].alias("template"),
            hit["first"].alias("first"),
            shingles.alias("shingles"),
        )

    passages = let(
        _tokenize(col("text")),
        lambda words: transform("places", lambda hit: extract_passage(words, hit)),
    )
    return join_on_doc_key(texts, candidates, how="inner").select(
        "doc_key", inline(passages)
    )


def _find_matching_spans(min_shared: Column) -> Column:
    """Find all spans in a passage that contain at least ``min_shared`` distinct template shingles.

    Each span starts on a template shingle and ends on one that has not appeared earlier in the span.
    """
    shingles = col("shingles")
    template_shingles = col("wanted")

    def find_spans_at(start: Column) -> Column:
        def find_matching_prefixes(window: Column) -> Column:
            def build_span(last_shingle: Column, n_extra: Column) -> Column:
                length = (
                    array_position(window, last_shingle).cast("int") + SHINGLE_WORDS - 1
                )
                return struct(
                    (size(template_shingles) - min_shared - n_extra).alias("lacking"),
                    length.alias("length"),
                    (col("first") + start).alias("start"),
                    (col("first") + start + length).alias("end"),
                    (min_shared + n_extra).alias("shared"),
                )

            return transform(
                F.slice(
                    array_intersect(window, template_shingles),
                    min_shared,
                    size(template_shingles),
                ),
                build_span,
            )

        return let(F.slice(shingles, start + 1, col("span")), find_matching_prefixes)

    starts = F.filter(
        index_range(size(shingles)),
        lambda start: array_contains(template_shingles, shingles[start]),
    )
    return flatten(transform(starts, find_spans_at))


def _spans_overlap(left: Column, right: Column) -> Column:
    return (right["start"] < left["end"]) & (left["start"] < right["end"])


def _select_non_overlapping(spans: Column) -> Column:
    """Greedily select non-overlapping spans from an array sorted best first."""

    def add_if_disjoint(acc: Column, span: Column) -> Column:
        return when(
            exists(acc, lambda other: _spans_overlap(span, other)), acc
        ).otherwise(array_append(acc, span))

    return aggregate(spans, F.slice(spans, 1, 0), add_if_disjoint)


def _resolve_overlapping_matches(candidates: Column) -> Column:
    """Drop matches that overlap a higher-scoring match, since related licenses have near-identical notices."""

    def is_outscored(match: Column) -> Column:
        overlapping = F.filter(candidates, lambda other: _spans_overlap(match, other))
        return array_max(overlapping["fit"]) > match["fit"]

    return transform(
        F.filter(candidates, lambda match: ~is_outscored(match)),
        lambda match: match.dropFields("fit"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Add the sorted ``licenses`` that each text names or quotes, along with the supporting ``matches``.

    ``templates`` has ``license`` and ``text`` columns and defaults to ``load_license_templates``. Words are
    case-insensitive runs of letters and digits. A template matches a span that contains at least ``min_containment``
    of its distinct three-word shingles and exceeds its length by at most the fraction ``1 - min_containment``.
    Every matching span is reported with ``start`` and exclusive ``end`` word offsets. Overlapping spans of the same
    template are resolved by highest containment, then shortest length, then earliest start. Templates with a null
    field or fewer than three words are ignored. Null and empty texts have no matches. Duplicate rows get the same
    result.
    """
    templates = (
        load_license_templates(docs.sparkSession) if templates is None else templates
    )
    prepared_templates = stored(_prepare_templates(templates, min_containment))
    min_shared = greatest(ceil_fraction(size("wanted"), min_containment), lit(1))
    n_shared = col("shared")
    n_missing = col("lacking")
    containment = n_shared / (n_shared + n_missing)
    score = n_shared - n_missing
    match = struct(
        "start", "end", "license", containment.alias("containment"), score.alias("fit")
    )
    verified = (
        broadcast_join_if_small(
            _find_candidate_passages(docs, prepared_templates, banding),
            prepared_templates.drop("text"),
            "template",
        )
        .filter(size(array_intersect("shingles", "wanted")) >= min_shared)
        .select(
            "doc_key",
            "template",
            "license",
            explode(_find_matching_spans(min_shared)).alias("stretch"),
        )
        .groupBy("doc_key", "template", "license")
        .agg(sort_array(collect_set("stretch")).alias("stretches"))
        .select("doc_key", "license", inline(_select_non_overlapping(col("stretches"))))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(match)).alias("found"))
        .select("doc_key", _resolve_overlapping_matches(col("found")).alias("matches"))
    )
    license_matches = coalesce("matches", array().cast(MATCHES_SCHEMA))
    return unwrap_rows(
        join_on_doc_key(wrap_rows(docs), verified),
        licenses=sort_array(array_distinct(license_matches["license"])),
        matches=license_matches,
    )
