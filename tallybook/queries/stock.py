"""Regulated stock reports: movement totals, position, items, errors, and per-tier details and summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import position, tiers
from tallybook.queries.defaults import REPORT_DATE


def stock_move_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each stock item's movement totals since its opening count."""
    return InventoryReports(spark, location).stock_totals


def stock_position(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the current units, weights and status of each open stock item."""
    return InventoryReports(spark, location, report_date).stock_position


def stock_report(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the on-hand quantities, location and status of each stock item."""
    return InventoryReports(spark, location, report_date).stock_report


def stock_errors(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return items with an invalid balance or a future pack date."""
    return position.stock_errors(
        InventoryReports(spark, location, report_date).stock_position
    )


def labelled_details(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return shipment-ready items with their product barcode and age."""
    return InventoryReports(spark, location, report_date).tier_details(tiers.LABELLED)


def packaged_details(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return in-process items with their product barcode."""
    return InventoryReports(spark, location, report_date).tier_details(tiers.PACKAGED)


def bulk_details(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return raw material items joined to each product that can be made from them."""
    return InventoryReports(spark, location, report_date).tier_details(tiers.BULK)


def labelled_summary(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate in-vault, shipment-ready stock by SKU."""
    return InventoryReports(spark, location, report_date).tier_summary(tiers.LABELLED)


def packaged_summary(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate in-vault, in-process stock by SKU."""
    return InventoryReports(spark, location, report_date).tier_summary(tiers.PACKAGED)


def bulk_summary(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate raw material by SKU across all statuses."""
    return InventoryReports(spark, location, report_date).tier_summary(tiers.BULK)
