"""Replenishment reports: stock turnover, stockouts, expiry risk and supply reorders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import replenishment, snapshots
from tallybook.queries.defaults import REPORT_DATE


def stock_turnover(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each SKU's stock turnover and ABC class over the last twelve months."""
    reports = InventoryReports(spark, location)
    return replenishment.compute_stock_turnover(
        *reports.stock_ledger, reports["product_map"], before=report_date
    )


def stockout_periods(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each labelled SKU's stockout periods and their duration in days."""
    reports = InventoryReports(spark, location)
    return replenishment.find_stockout_periods(
        *reports.stock_ledger, reports["product_map"], before=report_date
    )


def expiry_risk(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return labelled stock projected to be a year old before it sells, based on the recent sales rate."""
    reports = InventoryReports(spark, location)
    stock = snapshots.compute_latest_stock(*reports.stock_ledger, report_date)
    return replenishment.compute_expiry_risk(
        *reports.stock_ledger, stock, reports["product_map"], report_date
    )


def supply_reorder_list(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return supplies at or below their reorder point, with the number of units to order."""
    ledger = InventoryReports(spark, location).supply_ledger
    return replenishment.build_supply_reorder_list(
        *ledger, snapshots.compute_latest_supplies(*ledger), report_date
    )
