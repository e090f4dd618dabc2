"""Stock by production tier: bulk (raw material), packaged (in process) and labelled (ready to ship).

The product map assigns each product barcode one SKU per tier. Stock with an unmapped SKU appears in no
tier (see ``quality.find_unmapped_stock``), and stock whose SKU is mapped n times fans out to n rows (see
``quality.compute_shared_sku_inflation``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
)

from tallybook.functions.dates import days_until, pack_date
from tallybook.functions.quantities import grams, units
from tallybook.functions.text import greatest_text
from tallybook.operators.position import IN_VAULT
from tallybook.scale.joins import likely_listed, lookup
from tallybook.scale.sorting import sort_evenly
from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.sources.tables import conform_to_schema

LABELLED, PACKAGED, BULK = TIERS = ("labelled", "packaged", "bulk")
UNCLASSIFIED = "unclassified"
SKU = "internal_cansku"


def unpivot_tier_skus(
    product_map: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Unpivot the product map to rows of ``gtin``, ``tier`` and SKU, keeping duplicates and dropping null SKUs."""
    stack_args = ", ".join(f"'{tier}', cansku_{tier}" for tier in tiers)
    unpivoted = product_map.selectExpr(
        "gtin", f"stack({len(tiers)}, {stack_args}) AS (tier, {SKU})"
    )
    return unpivoted.filter(isnotnull(SKU))


def filter_by_tier(df: DataFrame, product_map: DataFrame, tier: str) -> DataFrame:
    """Return the rows whose SKU is mapped to the given tier."""
    return lookup(
        df,
        unpivot_tier_skus(product_map, [tier]).select(SKU).distinct(),
        SKU,
        how="semi",
    )


def most_finished_tier() -> Column:
    """Return an aggregate over ``unpivot_tier_skus`` rows that selects the ``tier`` closest to shipment."""
    return min_by("tier", array_position(lit(list(TIERS)), col("tier"))).alias("tier")


def with_inventory_class(df: DataFrame, product_map: DataFrame) -> DataFrame:
    """Add ``inventory_class``, the SKU's tier closest to shipment. One class per SKU avoids join fan-out."""
    sku_classes = (
        unpivot_tier_skus(product_map)
        .groupBy(SKU)
        .agg(most_finished_tier().alias("inventory_class"))
    )
    return lookup(df, sku_classes, SKU).fillna({"inventory_class": UNCLASSIFIED})


def sort_by_sku(df: DataFrame) -> DataFrame:
    """Sort item rows by SKU, then by inventory ID, in ascending order."""
    return sort_evenly(df, SKU, "inventory_id")


def add_product_age(details: DataFrame, report_date: date) -> DataFrame:
    """Add the days since packing: null for a missing or invalid pack date, negative for a future one."""
    return details.withColumn(
        "days_since_produced", days_until(report_date, pack_date(col("pack_on_date")))
    )


def join_tier_skus(
    report: DataFrame, product_map: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Join stock report rows of any status to the product map on SKU, once per matching map row and tier."""
    products = unpivot_tier_skus(product_map, tiers).withColumnRenamed(
        "gtin", "productgtin"
    )
    return lookup(likely_listed(report, products, SKU), products, SKU, how="inner")


def tier_details(
    report: DataFrame, product_map: DataFrame, tier: str, report_date: date
) -> DataFrame:
    """Return one tier's items with their product barcodes, sorted by SKU. Only labelled stock includes an age."""
    items = sort_by_sku(join_tier_skus(report, product_map, [tier])).withColumnRenamed(
        SKU, f"cansku_{tier}"
    )
    if tier == LABELLED:
        items = add_product_age(items, report_date)
    return conform_to_schema(items, PUBLISHED_SCHEMAS[f"{tier}_details"])


def compute_tier_totals(
    report: DataFrame, product_map: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Aggregate stock by tier and SKU in one pass over the report.

    Labelled and packaged totals include only in-vault stock; bulk totals include every status, even errors.
    ``actual_units`` and ``actual_net`` count each item once. ``quantity_unit`` and ``net_weight``, which
    the summaries publish, multiply those totals by the SKU's ``map_rows``.
    """
    status_scopes = sorted({tier == BULK for tier in tiers})
    skus = unpivot_tier_skus(product_map, tiers).withColumn(
        "any_status", col("tier") == BULK
    )
    sku_totals = (
        report.withColumn("any_status", explode(lit(status_scopes)))
        .filter(col("any_status") | (col("product_status") == IN_VAULT))
        .transform(likely_listed, skus, SKU, "any_status")
        .groupBy(SKU, "any_status")
        .agg(
            *map(greatest_text, ("product_description", "stage", "unit_name")),
            units(F.sum("quantity_unit")).alias("actual_units"),
            grams(F.sum("net_weight")).alias("actual_net"),
        )
    )
    # Both sides are grouped by the join keys, so the join needs no extra shuffle.
    mapping_counts = skus.groupBy(SKU, "any_status").agg(
        *[count_if(col("tier") == tier).alias(tier) for tier in tiers]
    )
    reported_columns = {
        "quantity_unit": units(col("actual_units") * col("map_rows")),
        "net_weight": grams(col("actual_net") * col("map_rows")),
    }
    per_tier = sku_totals.join(mapping_counts, [SKU, "any_status"]).unpivot(
        sku_totals.columns, list(tiers), "tier", "map_rows"
    )
    return (
        per_tier.filter("map_rows > 0").withColumns(reported_columns).drop("any_status")
    )


def tier_summary(report: DataFrame, product_map: DataFrame, tier: str) -> DataFrame:
    """Summarize one tier's stock per SKU, sorted by SKU, taking the maximum of each descriptive column."""
    return summary_of(compute_tier_totals(report, product_map, [tier]), tier)


def summary_of(totals: DataFrame, tier: str) -> DataFrame:
    """Filter ``compute_tier_totals`` output to one tier and conform it to that tier's summary schema."""
    sorted_totals = totals.filter(col("tier") == tier).orderBy(SKU)
    return conform_to_schema(
        sorted_totals.withColumnRenamed(SKU, f"cansku_{tier}"),
        PUBLISHED_SCHEMAS[f"{tier}_summary"],
    )


def totals_from_summary(summary: DataFrame, tier: str) -> DataFrame:
    """Convert a published tier summary to the ``compute_tier_totals`` columns used for stock lookups."""
    sku = col(f"cansku_{tier}").cast("bigint").alias(SKU)
    return summary.select(lit(tier).alias("tier"), sku, "quantity_unit", "net_weight")
