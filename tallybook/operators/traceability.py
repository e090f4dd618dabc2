"""Stock traceability: lots, recall scope and product families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sort_array,
    substr,
    when,
)

from tallybook.functions.quantities import grams, total
from tallybook.functions.text import fold, label
from tallybook.operators.position import OUTSIDE_AVAILABLE, STOCK_ERRORS, in_vault
from tallybook.operators.tiers import TIERS
from tallybook.scale.graphs import connected_components
from tallybook.scale.joins import lookup


def aggregate_holdings(position: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate in-vault net weight, off-site net weight and the error row count by ``group_key``."""
    return position.groupBy(group_key).agg(
        grams(total("net_weight_rt", in_vault())).alias("vault_net"),
        grams(total("net_weight_rt", col("status_rt") == OUTSIDE_AVAILABLE)).alias(
            "outside_net"
        ),
        count_if(col("status_rt").isin(*STOCK_ERRORS)).alias("error_rows"),
    )


def with_holdings(groups: DataFrame, holdings: DataFrame, join_key: str) -> DataFrame:
    """Join ``aggregate_holdings`` output to each group, filling in 0 for groups with no rows in the position."""
    return lookup(groups, holdings, join_key, nulls_match=True).fillna(
        0, holdings.columns[1:]
    )


def trace_lots(log: DataFrame, position: DataFrame) -> DataFrame:
    """Return each lot's item count, recorded locations, and remaining in-vault and off-site stock."""
    lot = label("lot_number").alias("lot_number")
    lot_records = log.filter(label("lot_number").isNotNull())
    item_counts = lot_records.groupBy(lot).agg(
        count_distinct(fold("inventory_id")).alias("item_count")
    )
    locations = (
        lot_records.groupBy(lot, fold("location").alias("location"))
        .agg(F.min("time").alias("time"))
        .groupBy("lot_number")
        .agg(
            F.min("time").alias("first_time"),
            sort_array(collect_list("location")).alias("locations"),
        )
    )
    return with_holdings(
        item_counts.join(locations, "lot_number"),
        aggregate_holdings(position, lot),
        "lot_number",
    )


def _cluster_linked_members(
    df: DataFrame, member: Column, links: list[tuple[str, Column]], counted: str
) -> DataFrame:
    """Find the connected components of members that share a link of the same type and value.

    Returns each member with its component's minimum member, member count, and number of links of type
    ``counted``. Edges connect members to links rather than to each other, so a link shared by n members
    needs only n edges.
    """

    def build_node_id(node_type: str, value: Column) -> Column:
        return concat(lit(f"{node_type}:"), value.cast("string"))

    member_node = build_node_id("member", member)
    first_link, *other_links = [
        build_node_id(link_type, value) for link_type, value in links
    ]
    # A self-loop keeps members without links in the graph.
    target_node = explode(array(coalesce(first_link, member_node), *other_links))
    edges = (
        df.filter(member.isNotNull())
        .select(member_node.alias("a"), target_node.alias("b"))
        .filter(isnotnull("b"))
    )
    node_id = col("node")
    nodes = connected_components(edges).select(
        "component",
        when(
            node_id.startswith("member:"), substr(node_id, lit(len("member:") + 1))
        ).alias("member"),
        node_id.startswith(f"{counted}:").alias("is_counted"),
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("member").alias("least"),
        count("member").alias("members"),
        count_if("is_counted").alias("links"),
    )
    members = nodes.filter(isnotnull("member"))
    return lookup(members, component_stats, "component", how="inner").select(
        "member", "least", "members", "links"
    )


def recall_groups(log: DataFrame) -> DataFrame:
    """Group items connected by shared lots or totes to determine the scope of a recall or hold."""
    links = [("lot", label("lot_number")), ("tote", label("tote_number"))]
    groups = _cluster_linked_members(log, fold("inventory_id"), links, counted="lot")
    return groups.toDF("inventory_id", "group_id", "group_items", "group_lots")


def product_families(product_map: DataFrame) -> DataFrame:
    """Group products that draw on the same stock through a shared SKU in any tier."""
    links = [("sku", col(f"cansku_{tier}")) for tier in TIERS]
    families = _cluster_linked_members(product_map, fold("gtin"), links, counted="sku")
    return families.toDF("gtin", "family_gtin", "family_products", "family_skus")
