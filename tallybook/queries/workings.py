"""Intermediate steps of the published tables, for tracing a value back to its source.

Each report shows one step's inputs alongside its output for all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import demand, ledger, orders, position, supplies, tiers
from tallybook.queries.defaults import REPORT_DATE
from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.session import create_scratch_dir
from tallybook.sources import inputs, published


def _compute_stock_balances(spark: SparkSession, location: str) -> DataFrame:
    reports = InventoryReports(spark, location)
    return position.compute_stock_balances(reports["stock_log"], reports.stock_totals)


def _compute_supply_balances(spark: SparkSession, location: str) -> DataFrame:
    reports = InventoryReports(spark, location)
    return position.compute_supply_balances(
        reports["supply_log"], reports.supply_totals
    )


def _build_tier_plan(reports: InventoryReports, tier: str) -> DataFrame:
    totals = tiers.compute_tier_totals(
        reports.stock_report, reports["product_map"], [tier]
    )
    return demand.with_tier_stock(
        reports.consolidated_demand, reports["product_map"], totals, [tier]
    )


def load_source(
    spark: SparkSession, location: str, table: str = "stock_log"
) -> DataFrame:
    """Load a source table as every job does: validated and cast to its declared schema."""
    return inputs.load_source(spark, location, table)


def publish_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the demand plan before the stock lookup, with its declared types and null stock columns."""
    path = f"{output or create_scratch_dir(spark)}/demand_vs_stock"
    return published.publish_table(
        InventoryReports(spark, location).consolidated_demand,
        PUBLISHED_SCHEMAS["demand_vs_stock"],
        path,
    )


def moves_after_opening(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock movements that affect a balance, each with the number of earlier stock counts."""
    reports = InventoryReports(spark, location)
    return ledger.moves_after_opening(
        reports["stock_moves"], reports["stock_log"]
    ).drop(ledger.ITEM_KEY)


def timed_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock movement totals that have both a start and an end time."""
    return ledger.timed_totals(InventoryReports(spark, location).stock_totals)


def open_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock log rows that are not closed."""
    return position.filter_open_items(InventoryReports(spark, location)["stock_log"])


def attach_totals(spark: SparkSession, location: str) -> DataFrame:
    """Join each open stock log row to its item's movement totals."""
    reports = InventoryReports(spark, location)
    return position.join_movement_totals(
        position.filter_open_items(reports["stock_log"]), reports.stock_totals
    )


def unit_gross_balance(spark: SparkSession, location: str) -> DataFrame:
    """Return the counted units and gross weight, their summed deltas, and the resulting current balances."""
    unit_cols = ("number_of_unit", "unit_change", "unit_rt")
    gross_cols = ("gross_weight", "gross_weight_change", "gross_weight_rt")
    return _compute_stock_balances(spark, location).select(
        "inventory_id", *unit_cols, *gross_cols
    )


def stock_net_weight(spark: SparkSession, location: str) -> DataFrame:
    """Return each stock item's current net weight and the inputs to its calculation method."""
    input_cols = (
        "calculation_method",
        "quantity_gram",
        "tare_weight",
        "net_weight_sum",
        "gross_weight_change",
    )
    return _compute_stock_balances(spark, location).select(
        "inventory_id", *input_cols, "net_weight_rt"
    )


def supply_net_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Return each supply item's current quantity and the inputs to its calculation method."""
    input_cols = (
        "calculation_method",
        "quantity_gram_or_unit",
        "net_weight_sum",
        "gross_weight_change",
    )
    return _compute_supply_balances(spark, location).select(
        "nc_inventory_id", *input_cols, "net_weight_rt"
    )


def last_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return each stock item's count time and last movement time, and the time and stage shown in reports."""
    time_cols = ("time", "last_move_time", "real_time")
    return _compute_stock_balances(spark, location).select(
        "inventory_id", *time_cols, "stage_rt"
    )


def stock_status(spark: SparkSession, location: str) -> DataFrame:
    """Return each stock item's balance-based status, before checking pack dates and dropping stale items."""
    input_cols = (
        "status",
        "calculation_method",
        "unit_rt",
        "gross_weight_rt",
        "net_weight_rt",
    )
    classified = position.add_stock_status(_compute_stock_balances(spark, location))
    return classified.select(
        "inventory_id", *input_cols, "pack_on_date", "real_time", "status_rt"
    )


def supply_status(spark: SparkSession, location: str) -> DataFrame:
    """Return each supply item's status and the balances that determine it."""
    classified = position.add_supply_status(_compute_supply_balances(spark, location))
    return classified.select(
        "nc_inventory_id", "status", "gross_weight_rt", "net_weight_rt", "status_rt"
    )


def flag_future_pack_date(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the stock statuses after checking pack dates against the report date."""
    return position.flag_future_pack_date(stock_status(spark, location), report_date)


def drop_stale_empty(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the stock statuses after dropping items that are both empty and stale."""
    return position.drop_stale_empty(stock_status(spark, location), report_date)


def position_columns(spark: SparkSession, location: str) -> DataFrame:
    """Select the position columns for every open stock item, including empty and stale ones."""
    return position.select_position_columns(
        position.add_stock_status(_compute_stock_balances(spark, location))
    )


def product_age(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each item's age from its pack date, regardless of tier."""
    report = InventoryReports(spark, location, report_date).stock_report
    return tiers.add_product_age(
        report.select("inventory_id", "pack_on_date"), report_date
    )


def sort_by_sku(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the full stock report in the sort order of the tier reports."""
    return tiers.sort_by_sku(
        InventoryReports(spark, location, report_date).stock_report
    )


def sort_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the full supply position in the sort order of the supply summary."""
    return supplies.sort_by_category(InventoryReports(spark, location).supply_position)


def distinct_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the order groups, formatted and then deduplicated."""
    reports = InventoryReports(spark, location)
    return orders.distinct_summary(
        orders.order_groups(reports.open_orders, reports["customer_skus"])
    )


def stack_demand(spark: SparkSession, location: str) -> DataFrame:
    """Union the order summary and forecast rows that feed the consolidated demand plan."""
    reports = InventoryReports(spark, location)
    return demand.stack_demand(reports.order_summary, reports["forecast"])


def plan_labelled_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the demand plan with labelled stock only."""
    return _build_tier_plan(
        InventoryReports(spark, location, report_date), tiers.LABELLED
    )


def plan_packaged_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the demand plan with packaged stock only."""
    return _build_tier_plan(
        InventoryReports(spark, location, report_date), tiers.PACKAGED
    )


def plan_bulk_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the demand plan with bulk stock only."""
    return _build_tier_plan(InventoryReports(spark, location, report_date), tiers.BULK)
