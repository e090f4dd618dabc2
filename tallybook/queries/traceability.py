"""Traceability reports: lots, genealogy, yields, recall scope and product families."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import production, snapshots, traceability
from tallybook.queries.defaults import REPORT_DATE


def lot_trace(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each lot's item count, locations and remaining stock."""
    reports = InventoryReports(spark, location, report_date)
    return traceability.trace_lots(reports["stock_log"], reports.stock_position)


def item_genealogy(spark: SparkSession, location: str) -> DataFrame:
    """Trace each item's lineage back to its root material."""
    return production.build_item_genealogy(
        InventoryReports(spark, location)["stock_log"]
    )


def material_trace(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the remaining stock of each root material, including all of its descendants."""
    stock_log, moves = InventoryReports(spark, location).stock_ledger
    return production.trace_materials(
        stock_log, snapshots.compute_latest_stock(stock_log, moves, report_date)
    )


def production_yield(spark: SparkSession, location: str) -> DataFrame:
    """Compare the weight consumed from each source item with the weight of the items produced from it."""
    return production.compute_production_yield(
        *InventoryReports(spark, location).stock_ledger
    )


def recall_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return groups of items connected by shared lots or totes."""
    return traceability.recall_groups(InventoryReports(spark, location)["stock_log"])


def product_families(spark: SparkSession, location: str) -> DataFrame:
    """Return groups of products connected by shared stock SKUs."""
    return traceability.product_families(
        InventoryReports(spark, location)["product_map"]
    )
