"""Find and group near-duplicate documents using an exact Jaccard similarity join on word shingles.

The join follows PPJoin+ (Xiao et al., 2008). With shingles globally ordered by ascending frequency, two similar sets
must share a shingle in their prefixes. Texts are joined on those prefixes, candidates are pruned by length,
positional and suffix filters, and each remaining pair is verified once.

A group of near-duplicates has quadratically many edges, but few are needed to connect it. Grouping therefore first
compares each text with just one centre text per prefix shingle. The full join then skips only the pairs that those
edges already connect, so the connected components are the same as if every edge had been computed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    first,
    least,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    when,
)

from tallybook.llm.batches import Batches, lengths_to_offsets, slice_batches
from tallybook.llm.frames import (
    skew_join_by_counts,
    doc_sort_key,
    stored,
    select_texts,
    unwrap_rows,
    wrap_rows,
    wrapped_text,
)
from tallybook.llm.shingle_sets import build_frequency_ordered_sets
from tallybook.scale.graphs import connected_components
from tallybook.scale.joins import lookup

# The suffix filter splits the hash space into buckets, 64 for each of these bitmap columns.
SUFFIX_COLUMNS = ("suffix_0", "suffix_1", "suffix_2", "suffix_3")
ENTRY = ("position", "size", "node", *SUFFIX_COLUMNS)
# Texts that share a prefix shingle are compared in tiles of about this many rows per side.
TILE_SIDE = 4096


def _generate_prefix_entries(batches: Batches, threshold: Fraction) -> Batches:
    """Emit one entry per shared prefix shingle, with bitmaps of the buckets holding an odd number of later shingles."""
    for batch in slice_batches(batches, "shared"):
        sizes, lengths = (
            batch["size"].to_numpy(),
            batch["shared"].value_lengths().to_numpy(),
        )
        shingles = batch["shared"].flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(sizes)), lengths)
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        min_overlap = np.array(
            [math.ceil(threshold * size) for size in sizes.tolist()], np.int64
        )
        prefix_indices = np.flatnonzero(
            last_indices[row_indices] - np.arange(len(row_indices))
            >= min_overlap[row_indices] - 1
        )
        row_indices = row_indices[prefix_indices]
        entries = {
            "shingle": shingles[prefix_indices],
            "position": sizes[row_indices]
            - 1
            - (last_indices[row_indices] - prefix_indices),
            "size": sizes[row_indices],
            "node": batch["node"].to_numpy()[row_indices],
        }
        column_indices, bit_offsets = divmod(shingles % (64 * len(SUFFIX_COLUMNS)), 64)
        for column_index, name in enumerate(SUFFIX_COLUMNS):
            parities = np.bitwise_xor.accumulate(
                (column_indices == column_index).astype(np.int64) << bit_offsets
            )
            entries[name] = (
                parities[last_indices[row_indices]] ^ parities[prefix_indices]
            )
        yield pa.RecordBatch.from_pydict(entries)


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in ("shingle", *ENTRY))
    return stored(
        sets.dropna().mapInArrow(
            partial(_generate_prefix_entries, threshold=threshold), schema
        )
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this ``overlap``, whose sizes sum to ``total_size``, meet the Jaccard threshold."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def _add_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {name: f"other_{name}" for name in (*ENTRY, "group")}
    )


def _filter_candidate_pairs(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct pairs ``a`` < ``b`` that could be similar, assuming they joined on their first shared shingle."""
    size, other_size, position, other_position = map(
        col, ("size", "other_size", "position", "other_position")
    )
    total_size = size + other_size
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}"))) for name in SUFFIX_COLUMNS
    )
    length_bound = least(size, other_size)
    position_bound = least(size - position, other_size - other_position)
    suffix_bound = shiftright(
        total_size - position - other_position - hamming_distance, 1
    )
    for max_overlap in (length_bound, position_bound, suffix_bound):
        candidates = candidates.filter(
            _meets_threshold(max_overlap, total_size, threshold)
        )
    return candidates.selectExpr(
        "least(node, other_node) AS a", "greatest(node, other_node) AS b"
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each pair's exact ``similarity`` and whether it meets the threshold (``is_link``)."""
    for side in "ab":
        side_sets = sets.dropna().selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
        )
        pairs = lookup(pairs, side_sets, side, how="inner")
    overlap = col("overlap")
    total_size = col("a_size") + col("b_size")
    return pairs.withColumn(
        "overlap", F.size(array_intersect("a_shared", "b_shared")).cast("bigint")
    ).select(
        "a",
        "b",
        (overlap / (total_size - overlap)).alias("similarity"),
        _meets_threshold(overlap, total_size, threshold).alias("is_link"),
    )


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each entry with its shingle's centre: the entry with the lowest prefix position."""
    centres = (
        entries.groupBy("shingle")
        .agg(F.min(struct(*ENTRY)).alias("centre"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .select("shingle", "n_rows", "centre.*")
    )
    return skew_join_by_counts(
        entries, stored(_add_other_prefix(centres)), "shingle", spread_by="node"
    ).filter("node != other_node")


def _pair_across_groups(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair entries that share a shingle but differ in ``group``. The left side excludes the shingle's largest group."""
    multi_group_shingles = (
        entries.groupBy("shingle", "group")
        .agg(count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.sum("members").alias("n_rows"),
            F.max(struct("members", "group")).alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        .filter("n_rows > largest.members")
        .selectExpr(
            "shingle",
            "n_rows",
            "smallest",
            "largest.group AS largest",
            f"int(ceil((n_rows - largest.members) / {TILE_SIDE})) AS tiles_down",
            f"int(ceil(n_rows / {TILE_SIDE})) AS tiles_across",
        )
    )
    can_meet_threshold = _meets_threshold(
        col("size") - col("position"), col("size") + col("smallest"), threshold
    )
    entries = skew_join_by_counts(
        entries, stored(multi_group_shingles), "shingle", spread_by="node"
    ).filter(can_meet_threshold)

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(hash(node), tiles_{hashed_axis}) AS {hashed_axis}",
            f"explode(sequence(0, tiles_{replicated_axis} - 1)) AS {replicated_axis}",
        )
        return df.selectExpr("shingle", "group", *ENTRY, *tile_exprs)

    left = assign_tiles(entries.filter("group != largest"), "down", "across")
    right = _add_other_prefix(assign_tiles(entries, "across", "down"))
    return left.join(right, ["shingle", "down", "across"]).filter(
        "group != other_group"
    )


def _assign_components(scored_pairs: DataFrame) -> DataFrame:
    components = connected_components(
        scored_pairs.filter("is_link").selectExpr("string(a) AS a", "string(b) AS b")
    )
    return components.selectExpr("bigint(node) AS node", "bigint(component) AS group")


def _find_similarity_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected component (``group``) of every ``node`` with at least one similarity edge."""
    entries = _build_prefix_index(sets, threshold)
    centre_pairs = stored(
        _verified(
            _filter_candidate_pairs(_pair_with_centres(entries), threshold),
            sets,
            threshold,
        )
    )
    grouped_entries = stored(
        lookup(entries, _assign_components(centre_pairs), "node").withColumn(
            "group", coalesce("group", "node")
        )
    )
    candidates = _filter_candidate_pairs(
        _pair_across_groups(grouped_entries, threshold), threshold
    )
    cross_group_pairs = stored(
        _verified(candidates.join(centre_pairs, ["a", "b"], "anti"), sets, threshold)
    )
    return stored(_assign_components(centre_pairs.union(cross_group_pairs)))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its ``digest``, minimum ``doc_id`` and ``n_rows``."""
    return stored(
        select_texts(docs)
        .groupBy(sha2("text", 256).alias("digest"))
        .agg(
            first("text").alias("text"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
    )


def find_similar_pairs(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct texts once, with its ``similarity``; see ``find_near_duplicate_groups``.

    Exact duplicates are collapsed. Each text is identified by its SHA-256 and its smallest id (null if it has none):
    ``digest_a`` and ``doc_id_a``, and likewise ``_b``. Null and blank texts are never paired. The output is
    quadratic in the size of a near-duplicate group, so prefer groups unless you need the individual pairs.
    """
    exact_threshold = _to_fraction(threshold)
    texts = _deduplicate_texts(docs)
    sets = stored(build_frequency_ordered_sets(texts, n_words, min_shared=threshold))
    candidates = _pair_across_groups(
        _build_prefix_index(sets, exact_threshold).withColumn("group", col("node")),
        exact_threshold,
    )
    similar_pairs = _verified(
        _filter_candidate_pairs(candidates, exact_threshold), sets, exact_threshold
    ).filter("is_link")
    for side in "ab":
        identifiers = texts.selectExpr(
            f"node AS {side}", f"doc_id AS doc_id_{side}", f"digest AS digest_{side}"
        )
        similar_pairs = lookup(similar_pairs, identifiers, side, how="inner")
    return similar_pairs.select(
        "doc_id_a", "doc_id_b", "digest_a", "digest_b", "similarity"
    )


def _with_duplicate_groups(
    docs: DataFrame, n_words: int, threshold: float
) -> DataFrame:
    """Return wrapped rows with their text ``digest``, shingle set ``size`` and group representative (``leader``)."""
    exact_threshold = _to_fraction(threshold)
    texts = _deduplicate_texts(docs)
    sets = stored(build_frequency_ordered_sets(texts, n_words, min_shared=threshold))
    nodes = texts.select(
        "node", "digest", "n_rows", doc_sort_key("digest").alias("own")
    )
    connected_nodes = _find_similarity_components(sets, exact_threshold).join(
        nodes.select("node", "own"), "node"
    )
    leaders = stored(
        connected_nodes.groupBy("group").agg(
            F.min("own").alias("leader"), count("*").alias("n_rows")
        )
    )
    node_leaders = skew_join_by_counts(
        connected_nodes, leaders, "group", spread_by="node"
    ).select("node", "leader")
    group_assignments = (
        nodes.join(sets.select("node", "size"), "node")
        .join(node_leaders, "node", "left")
        .select("digest", "n_rows", "size", coalesce("leader", "own").alias("leader"))
    )
    rows = wrap_rows(docs).withColumn("digest", sha2(wrapped_text(), 256))
    return skew_join_by_counts(
        rows, stored(group_assignments), "digest", spread_by="doc_key"
    )


def find_near_duplicate_groups(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in each document's connected component.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text's shingles are its distinct sequences
    of ``n_words`` words, or the whole text if it is shorter; they are compared by 64-bit hash. Two documents are
    connected if their Jaccard similarity is at least ``threshold``.

    A null or blank text has no shingles and matches nothing. Rows with null ids are matched normally, and
    ``component_id`` is null only if no member has an id. Rows that share an id are treated as separate documents.
    """
    component_id = when(col("size") > 0, col("leader.doc_id")).otherwise(
        col("row.doc_id")
    )
    return unwrap_rows(
        _with_duplicate_groups(docs, n_words, threshold),
        n_shingles=col("size"),
        component_id=component_id,
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``find_near_duplicate_groups``.

    Ties are broken by the smallest text digest. Null and blank texts belong to no group and are kept. Rows with
    the same id and text are deduplicated.
    """
    is_leader = col("row.doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("digest") == col("leader.digest")
    )
    retained_keys = (
        _with_duplicate_groups(docs, n_words, threshold)
        .filter(is_leader | (col("size") == 0))
        .select("doc_key")
        .distinct()
    )
    return unwrap_rows(
        wrap_rows(docs)
        .dropDuplicates(["doc_key"])
        .join(stored(retained_keys), "doc_key", "semi")
    )
