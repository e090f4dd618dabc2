"""Supply reports: movement totals, position, items, summary, days of cover and stage history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import position, supplies
from tallybook.queries.defaults import REPORT_DATE


def supply_move_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each supply item's movement totals since its opening count."""
    return InventoryReports(spark, location).supply_totals


def supply_position(spark: SparkSession, location: str) -> DataFrame:
    """Return the current units, quantity and status of each open supply item."""
    return InventoryReports(spark, location).supply_position


def supply_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the item-level report of on-hand supplies."""
    return position.supply_report(InventoryReports(spark, location).supply_position)


def supply_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate supplies by SKU and sort by category."""
    return supplies.supply_summary(InventoryReports(spark, location).supply_position)


def supply_days_of_cover(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each supply SKU's days of cover at its recent usage rate."""
    reports = InventoryReports(spark, location)
    return supplies.compute_days_of_cover(
        *reports.supply_ledger, reports.supply_position, report_date
    )


def supply_stage_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the start and end time of each stage for every supply item."""
    return supplies.build_stage_history(
        *InventoryReports(spark, location).supply_ledger
    )
