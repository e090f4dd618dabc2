"""Data quality checks on the inputs, and on records that the standard reports drop or duplicate."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.operators import catalogue, matching, quality
from tallybook.operators.ledger import union_ledger_reports
from tallybook.queries.defaults import REPORT_DATE
from tallybook.schemas import INPUT_SCHEMAS


def validate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Validate the eight inputs against their schemas, and count their null, blank and padded values."""
    reports = InventoryReports(spark, location)
    reports.check(INPUT_SCHEMAS)
    return reduce(
        DataFrame.union,
        [quality.profile_table(reports[name], name) for name in INPUT_SCHEMAS],
    )


def ignored_movements(spark: SparkSession, location: str) -> DataFrame:
    """Find movements in both ledgers that are excluded from the balances, with the reason for each."""
    reports = InventoryReports(spark, location)
    return union_ledger_reports(
        spark,
        lambda ledger: quality.find_ignored_movements(
            reports[ledger.moves], reports[ledger.log], ledger
        ),
    )


def repeated_movements(spark: SparkSession, location: str) -> DataFrame:
    """Find likely duplicate movements in both ledgers."""
    reports = InventoryReports(spark, location)
    return union_ledger_reports(
        spark,
        lambda ledger: quality.find_duplicate_movements(reports[ledger.moves], ledger),
    )


def misdated_movements(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find movements in both ledgers that were probably entered with the wrong year."""
    reports = InventoryReports(spark, location)
    return union_ledger_reports(
        spark,
        lambda ledger: quality.find_misdated_movements(
            reports[ledger.moves], reports[ledger.log], report_date, ledger
        ),
    )


def incomplete_movements(spark: SparkSession, location: str) -> DataFrame:
    """Find stock movements missing a value required by the item's calculation method."""
    reports = InventoryReports(spark, location)
    return quality.find_incomplete_movements(
        reports["stock_moves"], reports["stock_log"]
    )


def duplicate_log_ids(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate IDs in either log, and measure the resulting join fan-out of movements."""
    reports = InventoryReports(spark, location)
    return union_ledger_reports(
        spark,
        lambda ledger: quality.find_duplicate_log_ids(
            reports[ledger.moves], reports[ledger.log], ledger
        ),
    )


def opening_weight_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Find stock counts where net weight does not equal gross minus tare."""
    return quality.find_opening_weight_mismatches(
        InventoryReports(spark, location)["stock_log"]
    )


def stock_error_causes(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Diagnose the cause of each stock error, including errors in off-site stock."""
    return quality.diagnose_stock_errors(
        InventoryReports(spark, location, report_date).live_stock
    )


def unit_only_weight_drift(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find discrete items whose net weight is no longer consistent with their unit count."""
    return quality.find_unit_only_weight_drift(
        InventoryReports(spark, location, report_date).live_stock
    )


def unmapped_stock(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find stock excluded from all tier reports because its SKU is missing from the product map."""
    reports = InventoryReports(spark, location, report_date)
    return quality.find_unmapped_stock(reports.stock_position, reports["product_map"])


def shared_sku_inflation(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute how much the tier summaries overstate SKUs that appear in multiple product map rows."""
    reports = InventoryReports(spark, location, report_date)
    return quality.compute_shared_sku_inflation(
        reports.stock_report, reports["product_map"]
    )


def unmapped_orders(spark: SparkSession, location: str) -> DataFrame:
    """Summarize open demand excluded from the plan because its customer SKU is missing from the catalogue."""
    reports = InventoryReports(spark, location)
    return quality.summarize_unmapped_orders(
        reports.open_orders, reports["customer_skus"]
    )


def suggest_order_products(spark: SparkSession, location: str) -> DataFrame:
    """Suggest a likely match for each product name on open order lines with an unknown customer SKU."""
    reports = InventoryReports(spark, location)
    return matching.suggest_order_products(
        reports.open_orders, reports["customer_skus"], reports["forecast"]
    )


def order_case_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Find open order lines whose units, case count and case size are inconsistent."""
    reports = InventoryReports(spark, location)
    return quality.find_order_case_mismatches(
        reports.open_orders, reports["customer_skus"]
    )


def barcode_problems(spark: SparkSession, location: str) -> DataFrame:
    """Find barcodes corrupted by a spreadsheet or missing from the product map, with a fix where unambiguous."""
    return catalogue.find_barcode_problems(
        *InventoryReports(spark, location).open(
            "customer_skus", "forecast", "product_map"
        )
    )


def catalogue_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate customer SKUs in the catalogue, and measure how much they inflate open demand."""
    reports = InventoryReports(spark, location)
    return catalogue.find_catalogue_conflicts(
        reports.open_orders, reports["customer_skus"]
    )


def label_variants(spark: SparkSession, location: str) -> DataFrame:
    """Find inconsistently spelled statuses, locations and other labels, with the most common spelling of each."""
    reports = InventoryReports(spark, location)
    return catalogue.find_label_variants(
        {name: reports[name] for name in catalogue.LABEL_COLUMNS}
    )
