"""Planning reports: production requirements and allocation of on-hand stock to open orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import allocation, demand, position, snapshots, tiers
from tallybook.queries.defaults import REPORT_DATE
from tallybook.session import materialize


def _load_orders_and_stock(
    reports: InventoryReports,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    catalogue_df, product_map_df, *_ = reports.open(
        "customer_skus", "product_map", "shipments", "stock_log", "stock_moves"
    )
    return (
        reports.open_orders,
        catalogue_df,
        product_map_df,
        reports.tier_position(tiers.LABELLED),
    )


def corrected_demand_plan(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare demand per barcode with in-vault stock, without double counting."""
    reports = InventoryReports(spark, location)
    stock_df = snapshots.compute_latest_count_balances(
        *reports.stock_ledger, report_date
    )
    master_data = reports.open("customer_skus", "forecast", "product_map")
    return demand.corrected_demand_plan(reports.open_orders, *master_data, stock_df)


def production_shortfall(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each product's shortfall after netting demand against labelled, packaged and bulk stock."""
    reports = InventoryReports(spark, location, report_date)
    return demand.production_shortfall(
        reports.demand_vs_stock, reports["stock_log"], reports["product_map"]
    )


def bulk_requirements(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare raw material requirements per bulk SKU with in-vault stock."""
    reports = InventoryReports(spark, location)
    log_df = reports["stock_log"]
    product_map_df = reports["product_map"]
    # The position is used twice, so materialize the totals to scan the movements only once.
    live_stock_df = position.live_stock(
        log_df, materialize(reports.stock_totals), report_date
    )
    tier_totals = tiers.compute_tier_totals(
        position.stock_report(live_stock_df), product_map_df
    )
    plan_df = demand.demand_vs_stock(
        reports.order_summary, reports["forecast"], product_map_df, tier_totals
    )
    return demand.bulk_requirements(
        demand.production_shortfall(plan_df, log_df, product_map_df),
        live_stock_df,
        product_map_df,
    )


def order_coverage(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Allocate shipment-ready stock to open orders by ship date, and report each order's shortfall."""
    return allocation.order_coverage(
        *_load_orders_and_stock(InventoryReports(spark, location, report_date))
    )


def fifo_pick_list(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List the items to pick for each open order, oldest pack date first."""
    return allocation.fifo_pick_list(
        *_load_orders_and_stock(InventoryReports(spark, location, report_date))
    )


def complete_order_selection(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Select open orders to maximize the number shipped in full, with a reason for each excluded order."""
    return allocation.complete_order_selection(
        *_load_orders_and_stock(InventoryReports(spark, location, report_date))
    )
