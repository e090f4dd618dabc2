"""Warehouse management reports derived from the stock position."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import warehouse
from tallybook.queries.defaults import REPORT_DATE


def stock_rollup(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll up stock by status, location and stage, with subtotals and a grand total."""
    return warehouse.build_stock_rollup(
        InventoryReports(spark, location, report_date).stock_report
    )


def stock_aging(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return age statistics for each SKU's in-vault stock in all three tiers."""
    reports = InventoryReports(spark, location, report_date)
    return warehouse.compute_stock_aging(
        reports.stock_position, reports["product_map"], report_date
    )


def idle_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the ten heaviest items per location that have been idle for more than 31 days."""
    return warehouse.rank_idle_stock(
        InventoryReports(spark, location, report_date).stock_position, report_date
    )


def cycle_count_sample(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return a reproducible 5% random sample of each location's in-vault items for a physical count."""
    return warehouse.cycle_count_sample(
        InventoryReports(spark, location, report_date).stock_position
    )
