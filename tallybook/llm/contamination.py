"""Detect evaluation benchmark contamination in training documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains a given
fraction of them must contain one of the few that are rarest in the corpus. Only that prefix is joined to the
documents, so the join produces few false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tallybook.llm.arrays import (
    ascii_char_class,
    index_range,
    let,
    matches,
    ceil_fraction,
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

SHINGLE_WORDS = 3
# One or more characters other than ASCII punctuation, spaces and control characters.
WORD_PATTERN = (
    ascii_char_class(
        (chr(code) for code in range(128) if not chr(code).isalnum()), negate=True
    )
    + "+"
)


def _tokenize(text: Column) -> Column:
    return matches(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), WORD_PATTERN
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` per ``item_id`` as a string of space-separated words."""

    def build_windows(words: Column) -> Column:
        starts = index_range(
            greatest(F.size(words) - window_words + 1, least(F.size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: concat_ws(" ", F.slice(words, start + 1, window_words)),
        )

    windows = let(_tokenize(coalesce("text", lit(""))), build_windows)
    return benchmark.select("item_id", explode(windows).alias("window")).distinct()


def _shingle_size(words: Column) -> Column:
    return least(F.size(words), lit(SHINGLE_WORDS))


def _build_shingles(words: Column) -> Column:
    """Return a window's shingles in order, as word arrays. A window shorter than ``SHINGLE_WORDS`` is one shingle."""
    size = _shingle_size(words)
    return transform(
        index_range(F.size(words) - size + 1),
        lambda start: F.slice(words, start + 1, size),
    )


def _hash_corpus_shingles(texts: DataFrame, shingle_sizes: list[int]) -> DataFrame:
    """Return a ``shingle`` hash for each size and ``position``, or null if the shingle runs past the end of the text."""

    def hash_shingles(size: int) -> Column:
        words = col("words")
        return transform(
            words,
            lambda _, i: when(
                i + size <= F.size(words),
                xxhash64(*[words[i + j] for j in range(size)]),
            ),
        )

    return (
        texts.select("doc_key", _tokenize(col("text")).alias("words"))
        .withColumn("n_words", F.size("words"))
        .select(
            "doc_key",
            "n_words",
            posexplode(concat(*map(hash_shingles, shingle_sizes))).alias(
                "place", "shingle"
            ),
        )
        .select(
            "doc_key",
            "n_words",
            (col("place") % col("n_words")).alias("position"),
            "shingle",
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles with their ``offset``, where k is the number a match may miss."""
    hashes = transform(_build_shingles(col("words")), lambda shingle: xxhash64(shingle))
    window_shingles = windows.select(
        "window", "length", posexplode(hashes).alias("offset", "shingle")
    )
    frequencies = (
        broadcast_join_if_small(
            corpus_shingles,
            stored(window_shingles.select("shingle").distinct()),
            "shingle",
        )
        .groupBy("shingle")
        .count()
    )
    entry = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    max_missing = F.size("by_rarity") - ceil_fraction(
        F.size("by_rarity"), min_containment
    )
    return (
        lookup(window_shingles, frequencies, "shingle")
        .groupBy("window", "length")
        .agg(sort_array(collect_list(entry)).alias("by_rarity"))
        .select("window", "length", inline(F.slice("by_rarity", 1, max_missing + 1)))
        .filter("count > 0")
        .drop("count")
    )


def _find_occurrences(
    texts: DataFrame, item_windows: DataFrame, min_containment: float
) -> DataFrame:
    """Return the ``start`` and ``length``, in words, of each occurrence of a ``window`` in a text."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
    )
    windows = windows.withColumn("length", F.size("words"))
    (shingle_sizes,) = item_windows.agg(
        collect_set(_shingle_size(split("window", " ")))
    ).first()
    corpus_shingles = _hash_corpus_shingles(
        texts, sorted(shingle_sizes) or [SHINGLE_WORDS]
    )
    candidates = (
        broadcast_join_if_small(
            corpus_shingles,
            stored(_select_prefix_shingles(windows, corpus_shingles, min_containment)),
            "shingle",
        )
        .withColumn("start", col("position") - col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy("doc_key")
        .agg(collect_set(struct("start", "length", "window")).alias("candidates"))
    )

    def is_contained(words: Column, candidate: Column) -> Column:
        window_shingles = let(split(candidate["window"], " "), _build_shingles)
        span_shingles = let(
            F.slice(words, candidate["start"] + 1, candidate["length"]), _build_shingles
        )
        return let(
            zip_with(window_shingles, span_shingles, lambda a, b: a == b),
            lambda match_flags: F.size(array_remove(match_flags, False))
            >= ceil_fraction(F.size(match_flags), min_containment),
        )

    verified = let(
        _tokenize(col("text")),
        lambda words: F.filter("candidates", lambda c: is_contained(words, c)),
    )
    return join_on_doc_key(texts, candidates, how="inner").select(
        "doc_key", inline(verified)
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each contaminated ``doc_key``."""
    item_windows = stored(_build_benchmark_windows(benchmark, window_words))
    occurrences = stored(
        _find_occurrences(select_texts(docs), item_windows, min_containment)
    )
    hit_words = (
        occurrences.selectExpr(
            "doc_key", "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy("doc_key")
        .agg(sort_array(collect_set("word")).alias("hit_words"))
    )
    matched_items = (
        broadcast_join_if_small(
            occurrences.select("doc_key", "window").distinct(), item_windows, "window"
        )
        .groupBy("doc_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return hit_words.join(matched_items, "doc_key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (contaminated word positions) and the matching ``item_ids`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is split on ASCII whitespace and punctuation, and ASCII
    letters are lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.
    It matches a span of equal length that has at least ``min_containment`` of its shingles at the same offsets;
    the default requires an exact match. Every word in a matching span counts as a hit.

    Null and empty texts have no words or windows. An item with a null id produces hits but is omitted from
    ``item_ids``, and duplicate ids are listed once. Duplicate rows get the same result.
    """
    with_word_counts = wrap_rows(docs).withColumn(
        "n_words", regexp_count(wrapped_text(), lit(WORD_PATTERN)).cast("bigint")
    )
    return unwrap_rows(
        join_on_doc_key(
            with_word_counts,
            _find_contaminated_docs(docs, benchmark, window_words, min_containment),
        ),
        n_words=col("n_words"),
        hit_words=coalesce("hit_words", array()),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, unchanged. Null and empty texts are kept."""
    contaminated_keys = _find_contaminated_docs(
        docs, benchmark, window_words, min_containment
    ).select("doc_key")
    return unwrap_rows(join_on_doc_key(wrap_rows(docs), contaminated_keys, how="anti"))
