"""Remove boilerplate lines, including those where a date, number or name varies between documents.

Lines are grouped with a fixed-depth parse tree, as in the Drain log parser (He et al., 2017): the first level is
the token count, and the following levels are the leading tokens. Drain then merges each leaf's lines sequentially.
Here, templates are derived from per-position token counts, so no ordering is required and no task has to hold a
whole leaf. Each distinct line (variant) proposes a template and is then assigned to the earliest similar one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    flatten,
    get,
    isnull,
    lit,
    ltrim,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallybook.llm.arrays import ascii_char_class, index_range, let, ceil_fraction
from tallybook.llm.frames import (
    skew_join_by_counts,
    join_on_doc_key,
    doc_sort_key,
    stored,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from tallybook.scale.joins import MAX_SALTED_KEYS, HotKeys, lookup

WILDCARD = "<*>"
# Patterns that mark a token as variable: tokens containing a digit, email addresses and URLs.
VARIABLE_CHARACTER = ascii_char_class("0123456789@")
URL_MARK = "://"
VARIABLE_FIELD = f"[^ ]*?(?:{VARIABLE_CHARACTER}|{URL_MARK})[^ ]*+"
UNEVEN_SPACES = ("  ", "\t", "\v", "\f", "\r")
# A token is also treated as variable if the line's constant part is at least this many times as frequent.
RARITY = 2
# Upper bound on tokens per line, used to pack a token's count and position into one integer.
POSITIONS = 1 << 30
# Fraction of documents sampled to detect hot leaves. Affects only partitioning, not results.
SAMPLE_RATE = 0.01


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for generalising lines to templates and deciding which templates recur.

    Lines that share a template have the same token count and the same ``leading_tokens``. After variable fields
    are masked, at least the fraction ``similarity`` of their tokens must match the template. A template is
    recurring if it appears in at least ``min_documents`` documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 2


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace. Most lines are already clean, so cheap substring checks skip the regex."""
    needs_normalizing = reduce(or_, map(line.contains, UNEVEN_SPACES))
    return trim(
        when(needs_normalizing, regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _prepend_space(line: Column) -> Column:
    return concat(lit(" "), line)


def _mask_variable_fields(line: Column) -> Column:
    has_variable_fields = line.contains(URL_MARK) | line.rlike(VARIABLE_CHARACTER)
    masked = ltrim(
        regexp_replace(_prepend_space(line), f" {VARIABLE_FIELD}", f" {WILDCARD}")
    )
    return when(has_variable_fields, masked).otherwise(line)


def _count_tokens(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _leaf_key(line: Column, tree: TemplateTree) -> Column:
    return xxhash64(
        _count_tokens(line),
        _mask_variable_fields(substring_index(line, " ", tree.leading_tokens)),
    )


def _normalize_line(line: Column) -> Column:
    """Mask a line's variable fields. Lines with only variable fields, such as a row of numbers, are left unchanged."""
    return when(
        _prepend_space(line).rlike(f" (?!{VARIABLE_FIELD})"),
        _mask_variable_fields(line),
    ).otherwise(line)


def _lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    return (
        select_texts(docs)
        .select(
            "doc_key",
            "doc_id",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .filter(col("line").rlike(r"\S"))
        .withColumn("line", _normalize_whitespace(col("line")))
        .withColumn("leaf", _leaf_key(col("line"), tree))
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines whose leaf may be large enough for a template to recur, which filters out most prose.

    ``is_mixed`` is true unless all lines in the leaf are known to be identical. Hot leaves pass without being
    counted, so their lines are not shuffled into a single partition.
    """
    sample_counts = (
        _lines(docs.sample(SAMPLE_RATE, seed=0), tree)
        .groupBy("leaf")
        .count()
        .filter("count > 1")
    )
    hot_leaves = sample_counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
    is_hot = col("leaf").isin([row.leaf for row in hot_leaves])
    leaf_window = Window.partitionBy("part")
    return (
        _lines(docs, tree)
        .withColumn(
            "part", when(is_hot, xxhash64("doc_key", "line_no")).otherwise(col("leaf"))
        )
        .withColumn("hashed", xxhash64("line"))
        .select(
            "*",
            count("*").over(leaf_window).alias("n_rows"),
            (
                is_hot
                | (
                    F.min("hashed").over(leaf_window)
                    < F.max("hashed").over(leaf_window)
                )
            ).alias("is_mixed"),
        )
        .filter(is_hot | (col("n_rows") >= tree.min_documents))
        .select(
            "doc_key",
            "doc_id",
            "line_no",
            "leaf",
            "is_mixed",
            _normalize_line(col("line")).alias("wording"),
        )
        .withColumn("variant", unhex(md5("wording")))
    )


def _render_template(gaps: Column) -> Column:
    """Render a line's ``tokens`` as a template string, with wildcards at the ascending positions in ``gaps``."""
    tokens = col("tokens")

    def slice_constant_tokens(i: Column, end: Column) -> Column:
        start = coalesce(get(gaps, i - 1) + 1, lit(0))
        return F.slice(tokens, start + 1, end - start)

    segments = transform(
        gaps, lambda gap, i: array_append(slice_constant_tokens(i, gap), WILDCARD)
    )
    return concat_ws(
        " ", flatten(segments), slice_constant_tokens(size(gaps), size(tokens))
    )


def _count_occurrences(lines: DataFrame, key: str = "template_key") -> DataFrame:
    """Return the document count, line count and ``first`` document for each ``key``."""
    return (
        lines.groupBy(key, "doc_key", "doc_id")
        .count()
        .groupBy(key)
        .agg(
            count("*").alias("n_documents"),
            F.sum("count").alias("n_rows"),
            F.min(doc_sort_key("doc_key")).alias("first"),
        )
    )


def _aggregate_variants(lines: DataFrame) -> DataFrame:
    """Return each ``variant`` (distinct normalized line) with its occurrence counts and a unique id in ``number``."""
    variants = lines.select("variant", "leaf", "is_mixed", "wording").dropDuplicates(
        ["variant"]
    )
    return variants.join(_count_occurrences(lines, "variant"), "variant").withColumn(
        "number", monotonically_increasing_id()
    )


def _assign_templates(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive a ``template`` for each ``variant`` that shares enough tokens with others in its leaf.

    A cell is a (leaf, position, token) triple. ``cells`` lists the frequent cells a variant shares with others,
    rarest first, and its template keeps the last ``n_fixed`` of them. A variant matches a template if it has at
    least ``needed`` of its cells. Cells unique to one variant cannot link it to another, so they are omitted.
    """
    variants = variants.filter("is_mixed")
    tokens = split("wording", " ")
    n_documents = col("n_documents")
    # There is one cell per token, so keep these rows down to a few numeric columns.
    cells = variants.select(
        "number", "leaf", n_documents, posexplode(tokens).alias("position", "token")
    )
    cells = cells.withColumn("cell", xxhash64("leaf", "position", "token"))
    cell_support = cells.groupBy("cell").agg(
        F.sum(n_documents).alias("support"), count("*").alias("n_rows")
    )
    shared_cells = stored(
        cell_support.filter(
            (col("n_rows") > 1) & (col("support") >= tree.min_documents)
        )
    )
    cells_by_variant = (
        skew_join_by_counts(
            cells, shared_cells, "cell", spread_by="number", by_hash=True
        )
        .select("number", (col("support") * POSITIONS + col("position")).alias("entry"))
        .repartition("number")
        .groupBy("number")
        .agg(sort_array(collect_list("entry")).alias("common"))
    )

    def unpack_support(entry: Column) -> Column:
        return call_function("div", entry, lit(POSITIONS))

    def unpack_position(entry: Column) -> Column:
        return (entry % POSITIONS).cast("int")

    def hash_cell(position: Column) -> Column:
        return xxhash64("leaf", position, col("tokens")[position])

    frame_support = col("frame_support")
    # A cell's support is always at least its variant's document count.
    keeps_all_tokens = (n_documents >= tree.min_documents) & (
        n_documents * RARITY > frame_support
    )
    gaps = array_except(index_range(size("tokens")), _fixed_cells("positions"))
    return (
        variants.join(cells_by_variant, "number")
        .withColumn(
            "needed", ceil_fraction(_count_tokens(col("wording")), tree.similarity)
        )
        .filter(size("common") >= col("needed"))
        .withColumns(
            {"tokens": tokens, "positions": transform("common", unpack_position)}
        )
        .withColumn(
            "frame_support", unpack_support(element_at("common", -col("needed")))
        )
        .withColumn(
            "n_fixed",
            size(
                F.filter(
                    "common",
                    lambda entry: unpack_support(entry) * RARITY > frame_support,
                )
            ),
        )
        .withColumn("cells", transform("positions", hash_cell))
        .withColumn(
            "template",
            when(keeps_all_tokens, col("wording")).otherwise(
                let(gaps, _render_template)
            ),
        )
        .select(
            "variant",
            "number",
            "template",
            "needed",
            "n_fixed",
            "cells",
            _rarest_cells("cells"),
        )
        .withColumn("template_key", unhex(md5("template")))
    )


def _fixed_cells(cells_col: str) -> Column:
    return F.slice(cells_col, -col("n_fixed"), col("n_fixed"))


def _rarest_cells(cells_col: str) -> Column:
    """Return enough of the rarest cells that a matching variant and template must share one (prefix filtering)."""
    return F.slice(cells_col, 1, size(cells_col) - col("needed") + 1).alias("rarest")


def _merged(
    variants: DataFrame, template_counts: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Map each ``variant`` to its best matching ``template_key``, keeping its original key as ``proposed``.

    Templates that already recur on their own rank first, with ties broken by earliest document.
    """
    rank = struct(
        (col("n_documents") < tree.min_documents).alias("is_rare"),
        "first.unnamed",
        "first.doc_id",
        "template_key",
    )
    # Variants with the same template can differ in which masked fields they keep fixed, so index every such form.
    proposals = variants.select(
        "template_key", "needed", _fixed_cells("cells").alias("fixed")
    ).distinct()
    templates = stored(
        proposals.join(template_counts.hint("shuffle_hash"), "template_key").select(
            "template_key", "fixed", _rarest_cells("fixed"), rank.alias("rank")
        )
    )
    cell = explode("rarest").alias("cell")
    index = templates.select("rank", cell)
    hot_keys = HotKeys(variants.select("number", cell), "cell", spread_by="number")

    def find_candidates(query_variants: DataFrame, cell_index: DataFrame) -> DataFrame:
        return hot_keys.lookup(
            query_variants.select("number", cell), cell_index.hint("merge"), "inner"
        ).drop("cell")

    def select_best_match(pairs: DataFrame) -> DataFrame:
        variant_cells = variants.selectExpr(
            "number", "variant", "needed", "cells", "template_key AS proposed"
        )
        pairs = lookup(
            pairs.select("*", "rank.template_key"),
            variant_cells.hint("merge"),
            "number",
            how="inner",
        )
        return (
            lookup(
                pairs,
                templates.select("template_key", "fixed").hint("merge"),
                "template_key",
                how="inner",
            )
            .filter(size(array_intersect("cells", "fixed")) >= col("needed"))
            .groupBy("number", "variant", "proposed")
            .agg(F.min("rank")["template_key"].alias("template_key"))
        )

    # Most variants match their top-ranked candidate. Try it first to avoid comparing near-duplicates pairwise.
    best_rank = F.min("rank").alias("rank")
    matched = stored(
        select_best_match(
            find_candidates(variants, index.groupBy("cell").agg(best_rank))
            .groupBy("number")
            .agg(best_rank)
        )
    )
    unmatched = variants.join(
        matched.select("number").hint("shuffle_hash"), "number", "anti"
    )
    return matched.unionByName(
        select_best_match(find_candidates(unmatched, index).distinct())
    ).drop("number")


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, zero-based ``line_no`` and ``template`` for each line whose template recurs.

    ``n_documents`` counts the documents containing the template, and ``in_first`` flags the one with the smallest
    id. Rows with the same id and text count as one document, and null ids sort last.
    """
    lines = stored(_find_candidate_lines(docs, tree))
    occurrences = lines.select("doc_key", "doc_id", "line_no", "variant")
    variants = stored(_aggregate_variants(lines))
    proposals = stored(_assign_templates(variants, tree))
    hot_keys = HotKeys(variants, "variant", spread_by="doc_key", counted_in="n_rows")
    is_recurring = col("n_documents") >= tree.min_documents

    def join_occurrences(lookup_df: DataFrame) -> DataFrame:
        return hot_keys.lookup(occurrences, lookup_df.hint("shuffle_hash"), "inner")

    proposal_counts = _count_occurrences(
        join_occurrences(proposals.select("variant", "template_key"))
    )
    merged = stored(_merged(proposals, proposal_counts, tree))
    # A reassigned line still counts toward its proposed template, so the lines that remain there stay recurring.
    template_keys = explode(array_distinct(array("template_key", "proposed")))
    template_counts = _count_occurrences(
        join_occurrences(merged).withColumn("template_key", template_keys)
    ).filter(is_recurring)
    template_texts = proposals.select("template_key", "template").distinct()
    recurring = stored(
        template_texts.join(template_counts.hint("shuffle_hash"), "template_key")
    )
    # A variant with no similar variants is its own template.
    singletons = (
        variants.filter(is_recurring)
        .join(proposals.select("number").hint("shuffle_hash"), "number", "anti")
        .selectExpr("variant", "wording AS template", "n_documents", "first")
    )
    clustered = skew_join_by_counts(
        merged, recurring, "template_key", spread_by="variant"
    ).select(*singletons.columns)
    return join_occurrences(singletons.union(clustered)).selectExpr(
        "doc_key",
        "doc_id",
        "line_no",
        "template",
        "n_documents",
        "doc_key = first.doc_key AS in_first",
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` from each ``text`` and add their count as ``n_dropped``.

    With ``keep_first``, the first document containing a template keeps its lines, so a heavily duplicated article
    is not removed from the corpus entirely. Lines are split on line feeds. Blank lines and lines repeated only
    within one document are kept. Null and empty texts are unchanged, and a text that loses all its lines becomes
    empty. Duplicate rows count once and get the same result.
    """
    lines = find_recurring_lines(docs, tree)
    if keep_first:
        lines = lines.filter(~col("in_first"))
    lines_to_drop = lines.groupBy("doc_key").agg(
        collect_set("line_no").alias("dropped")
    )

    def rebuild_text(all_lines: Column) -> Column:
        kept_indices = array_except(index_range(size(all_lines)), "dropped")
        return array_join(
            transform(kept_indices, lambda line_no: all_lines[line_no]), "\n"
        )

    return unwrap_rows(
        join_on_doc_key(wrap_rows(docs), lines_to_drop),
        text=when(isnull("dropped"), col("row.text")).otherwise(
            let(split("row.text", "\n"), rebuild_text)
        ),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    )
