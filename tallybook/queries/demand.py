"""Open orders and forecast thresholds, and how they compare with stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import demand, orders
from tallybook.queries.defaults import REPORT_DATE


def open_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the order lines that have not been started, with parsed ship dates."""
    return InventoryReports(spark, location).open_orders


def order_details(spark: SparkSession, location: str) -> DataFrame:
    """Return the open order lines for packing, sorted by product and excise region."""
    return orders.order_details(InventoryReports(spark, location).open_orders)


def resolve_customer_skus(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each open order line with its product GTIN, case GTIN and case size."""
    inventory = InventoryReports(spark, location)
    return orders.resolve_customer_skus(
        inventory.open_orders, inventory["customer_skus"]
    )


def order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate open orders by product name and case GTIN."""
    return InventoryReports(spark, location).order_summary


def order_backlog(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return open, overdue and undated order volume per distributor and receiver."""
    return orders.order_backlog(
        InventoryReports(spark, location).open_orders, report_date
    )


def excise_demand(spark: SparkSession, location: str) -> DataFrame:
    """Sum the open order units that need excise marking, by region and week."""
    return orders.excise_demand(InventoryReports(spark, location).open_orders)


def consolidate_demand(spark: SparkSession, location: str) -> DataFrame:
    """Combine ordered and forecast units into one row per product name."""
    return InventoryReports(spark, location).consolidated_demand


def demand_by_gtin(spark: SparkSession, location: str) -> DataFrame:
    """Return demand per GTIN, with the ordered units that the name-based plan misallocates."""
    inventory = InventoryReports(spark, location)
    return demand.demand_by_gtin(
        inventory.open_orders, inventory["customer_skus"], inventory["forecast"]
    )


def demand_vs_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each product's ordered and forecast units with its labelled, packaged and bulk stock."""
    return InventoryReports(spark, location, report_date).demand_vs_stock
