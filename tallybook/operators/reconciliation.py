"""Reconcile shipped orders against the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallybook.functions.dates import month_of, parse_ship_date
from tallybook.functions.quantities import from_hundredths, total, units
from tallybook.functions.text import fold, product_barcode
from tallybook.operators.card import StockCard
from tallybook.operators.ledger import ITEM_KEY, item_join_key
from tallybook.operators.orders import (
    CUSTOMER_SKU_KEY,
    SHIPPED,
    sku_products,
    with_customer_sku_key,
)
from tallybook.operators.tiers import LABELLED, SKU, unpivot_tier_skus
from tallybook.scale.joins import lookup

# Normalized reason code that marks a withdrawal as a customer sale.
SALE_REASON = "sale"


def _sum_shipped_units(shipments: DataFrame, catalogue: DataFrame) -> DataFrame:
    monthly_shipments = (
        with_customer_sku_key(shipments.filter(fold("status") == SHIPPED))
        .withColumn("day", parse_ship_date(col("po_shipdate")))
        .groupBy(CUSTOMER_SKU_KEY, month_of("day").alias("month_start"))
        .agg(F.sum("quantity_unit").alias("shipped_units"))
    )
    return lookup(monthly_shipments, sku_products(catalogue), CUSTOMER_SKU_KEY)


def _sum_sold_units(
    log: DataFrame, movements: DataFrame, reasons: DataFrame, product_map: DataFrame
) -> DataFrame:
    entry_id = col("entry_id")
    sales = (
        reasons.groupBy(item_join_key(), "time")
        .agg(
            (
                F.max(when(fold("reason") == SALE_REASON, entry_id)) == F.max(entry_id)
            ).alias("is_sale")
        )
        .filter("is_sale")
    )
    monthly_sales = (
        StockCard(log, movements, (SKU,))
        .entries.filter("unit_change < 0")
        .join(sales, [ITEM_KEY, "time"], "semi")
        .groupBy(SKU, month_of("time").alias("month_start"))
        .agg(units(from_hundredths(-F.sum("unit_change"))).alias("sold_units"))
    )
    sku_barcodes = (
        unpivot_tier_skus(product_map, [LABELLED])
        .groupBy(SKU)
        .agg(F.max(product_barcode("gtin")).alias("productgtin"))
    )
    return lookup(monthly_sales, sku_barcodes, SKU)


def reconcile_shipments(
    log: DataFrame,
    movements: DataFrame,
    reasons: DataFrame,
    product_map: DataFrame,
    shipments: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Compare units on shipped order lines with units recorded as sold in the ledger, per product and month.

    A stock card withdrawal is a sale if the latest reason for its item and time is ``SALE_REASON``. Each order line
    and sale is counted once, under the maximum barcode mapped to its SKU; missing barcodes and dates are grouped
    under null. ``unbooked_units`` were shipped without a sale in the ledger, or the reverse if negative.
    """
    return (
        _sum_shipped_units(shipments, catalogue)
        .unionByName(
            _sum_sold_units(log, movements, reasons, product_map),
            allowMissingColumns=True,
        )
        .groupBy("productgtin", "month_start")
        .agg(
            *[
                units(total(name)).alias(name)
                for name in ("shipped_units", "sold_units")
            ]
        )
        .withColumn("unbooked_units", units(col("shipped_units") - col("sold_units")))
    )
