"""Production lineage: item genealogy, remaining stock per raw material, and the yield of each production step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from tallybook.functions.quantities import (
    from_hundredths,
    grams,
    null_to_zero,
    sum_outflow,
    rounded_ratio,
    to_hundredths,
    total,
)
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.ledger import (
    GROSS_DELTA,
    ITEM_KEY,
    NET_DELTA,
    UNIT_DELTA,
    salted_join_items,
    with_item_key,
)
from tallybook.operators.position import WEIGHED
from tallybook.operators.traceability import aggregate_holdings, with_holdings
from tallybook.scale.graphs import trace_roots
from tallybook.scale.joins import lookup
from tallybook.session import materialize

# In a note with this prefix, the text up to the first semicolon (if any) is the id of the source item.
SOURCE_PREFIX = "from "


def _extract_parents(log: DataFrame) -> DataFrame:
    """Return each item as a ``node`` whose ``parent`` is the smallest logged id named as a source in its notes."""
    item_notes = log.filter(isnotnull("inventory_id")).select(
        fold("inventory_id").alias("node"), normalize_column("note")
    )
    source_id = substring_index(substr("note", lit(len(SOURCE_PREFIX) + 1)), ";", 1)
    source_refs = item_notes.select(
        "node", when(col("note").startswith(SOURCE_PREFIX), source_id).alias("source")
    )
    logged_items = item_notes.selectExpr("node AS source", "node AS parent").distinct()
    edges = lookup(source_refs, logged_items, "source", how="inner").select(
        "node", "parent"
    )
    return (
        edges.union(item_notes.selectExpr("node", "NULL"))
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


def build_item_genealogy(log: DataFrame) -> DataFrame:
    """Derive each item's parent, root material and depth from the log's notes.

    Sources missing from the log are ignored. If there are several sources, the smallest id is the parent. Root and
    depth are null when the source references form a cycle.
    """
    return trace_roots(_extract_parents(log)).selectExpr(
        "node AS inventory_id",
        "parent AS parent_id",
        "root AS root_id",
        "CAST(depth AS int) AS depth",
    )


def trace_materials(log: DataFrame, position: DataFrame) -> DataFrame:
    """Return each root material's descendant count and the remaining stock of the material and its descendants.

    This is the stock that a hold on the material would affect. Items whose source references form a cycle are
    grouped under a null ``root_id``.
    """
    genealogy = build_item_genealogy(log)
    root_stats = genealogy.groupBy("root_id").agg(
        count("parent_id").alias("descendants"), F.max("depth").alias("generations")
    )
    items = position.withColumn("inventory_id", fold("inventory_id"))
    items_with_root = lookup(
        items, genealogy.select("inventory_id", "root_id"), "inventory_id", how="inner"
    )
    return with_holdings(
        root_stats, aggregate_holdings(items_with_root, col("root_id")), "root_id"
    )


def _sum_withdrawals(movements: DataFrame, first_counts: DataFrame) -> DataFrame:
    """Sum each item's withdrawals after its first count: gross grams, net grams, and units with no net weight."""
    deltas = {
        "gross_out": to_hundredths(GROSS_DELTA),
        "net_out": to_hundredths(NET_DELTA),
        "unweighed_out": when(isnull(NET_DELTA), to_hundredths(UNIT_DELTA)),
    }
    agg_exprs = [
        grams(from_hundredths(sum_outflow(delta))).alias(name)
        for name, delta in deltas.items()
    ]
    opening_times = first_counts.selectExpr(
        f"node AS {ITEM_KEY}", "first.time AS opened"
    )
    after_opening = salted_join_items(
        with_item_key(movements), opening_times, how="inner"
    ).filter("time > opened")
    return after_opening.groupBy(col(ITEM_KEY).alias("node")).agg(*agg_exprs)


def compute_production_yield(log: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each source item's mass balance: its withdrawals versus the opening weight of the items made from it.

    ``made_net`` sums the first dated counts of the produced items. Withdrawals with no weight are converted using
    the unit weight of the source's first count. ``unaccounted_net`` is waste, loss or stock sold unprocessed; a
    negative value means that output exceeds the recorded withdrawals. As in the balances, withdrawals that
    are undated or not after the source's first count are ignored.
    """
    count_struct = struct(
        "time",
        "quantity_gram",
        "number_of_unit",
        fold("calculation_method").alias("method"),
    )
    first_counts = materialize(
        log.filter(isnotnull("time"))
        .groupBy(fold("inventory_id").alias("node"))
        .agg(F.min(count_struct).alias("first"))
    )
    output_by_source = (
        _extract_parents(log)
        .filter("parent != node")
        .join(first_counts, "node", "left")
        .groupBy("parent")
        .agg(
            count("*").alias("items_made"),
            grams(total("first.quantity_gram")).alias("made_net"),
        )
        .withColumnRenamed("parent", "node")
    )
    imputed_net = rounded_ratio(
        col("unweighed_out") * col("first.quantity_gram"),
        col("first.number_of_unit"),
        2,
    )
    withdrawn_net = col("net_out") + null_to_zero(grams(imputed_net))
    input_net = col("used_net")
    output_net = col("made_net")
    return (
        output_by_source.join(first_counts, "node", "left")
        .join(_sum_withdrawals(movements, first_counts), "node", "left")
        .withColumn(
            "used_net",
            when(col("first.method") == WEIGHED, col("gross_out")).otherwise(
                withdrawn_net
            ),
        )
        .withColumn("used_net", grams(null_to_zero(input_net)))
        .select(
            col("node").alias("inventory_id"),
            "items_made",
            input_net,
            output_net,
            grams(input_net - output_net).alias("unaccounted_net"),
            when(input_net > 0, output_net.cast("double") / input_net).alias(
                "yield_share"
            ),
        )
    )
