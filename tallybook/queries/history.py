"""Stock history reports: audit trails, period balances, point-in-time positions and the regulatory return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import history, reconciliation, regulatory, snapshots
from tallybook.queries.defaults import REPORT_DATE, YEAR_END


def stock_card(spark: SparkSession, location: str) -> DataFrame:
    """Return every item's running balance after each count and movement."""
    return history.stock_card(*InventoryReports(spark, location).stock_ledger)


def overdraft_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return each period in which an item's book balance was negative."""
    return history.overdraft_episodes(*InventoryReports(spark, location).stock_ledger)


def recount_variance(spark: SparkSession, location: str) -> DataFrame:
    """Compare each recount with the book balance to identify shrinkage and recording errors."""
    return history.recount_variance(*InventoryReports(spark, location).stock_ledger)


def monthly_stock_rollforward(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return opening stock, additions, reductions and closing stock per SKU and month."""
    return history.monthly_stock_rollforward(
        *InventoryReports(spark, location).stock_ledger, before=report_date
    )


def daily_location_balance(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each location's end-of-day balance for every day before the report date."""
    return history.daily_location_balance(
        *InventoryReports(spark, location).stock_ledger, before=report_date
    )


def regulatory_stock_return(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the monthly regulatory return, covering all stock by inventory class."""
    inventory = InventoryReports(spark, location)
    inputs = (*inventory.stock_ledger, inventory["product_map"], inventory["shipments"])
    return regulatory.build_regulatory_stock_return(*inputs, before=report_date)


def shipment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile shipped order units against units recorded as sold in the ledger, per product and month."""
    input_names = (
        "stock_log",
        "stock_moves",
        "move_reasons",
        "product_map",
        "shipments",
        "customer_skus",
    )
    return reconciliation.reconcile_shipments(
        *InventoryReports(spark, location).open(*input_names)
    )


def stock_position_latest_count(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the stock position from each item's latest count, ignoring earlier counts."""
    return snapshots.compute_latest_count_balances(
        *InventoryReports(spark, location).stock_ledger, report_date
    )


def stock_position_as_of(
    spark: SparkSession, location: str, day: date = YEAR_END
) -> DataFrame:
    """Return the stock position as of the end of ``day``."""
    return snapshots.stock_position_as_of(
        *InventoryReports(spark, location).stock_ledger, day
    )


def stock_position_changes(
    spark: SparkSession,
    location: str,
    day: date = YEAR_END,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the items that were added, removed or changed since the end of ``day``."""
    return snapshots.diff_stock_positions(
        *InventoryReports(spark, location).stock_ledger, day, report_date
    )
