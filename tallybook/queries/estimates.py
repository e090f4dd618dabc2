"""Approximate ledger statistics and model-based estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.books import InventoryReports
from tallybook.models import anomalies, depletion, forecasting, unit_weights
from tallybook.operators import activity
from tallybook.operators.ledger import union_ledger_reports
from tallybook.queries.defaults import DEPLETION_START, FORECAST_START, YEAR_START


def approx_active_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate distinct count of items moved per month, per year and overall, for both ledgers."""
    inventory = InventoryReports(spark, location)
    return union_ledger_reports(
        spark,
        lambda ledger: activity.approx_active_items(inventory[ledger.moves], ledger),
    )


def approx_withdrawal_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate quantiles of withdrawal weight per month."""
    return activity.approx_withdrawal_quantiles(
        InventoryReports(spark, location)["stock_moves"]
    )


def approx_busiest_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock items that account for at least 0.1% of a month's movements."""
    return activity.approx_busiest_items(
        InventoryReports(spark, location)["stock_moves"]
    )


def demand_forecast(
    spark: SparkSession, location: str, day: date = FORECAST_START
) -> DataFrame:
    """Return each product's forecast and actual ordered units for the three months from ``day``."""
    inventory = InventoryReports(spark, location)
    return forecasting.demand_forecast(
        inventory["shipments"], inventory["customer_skus"], cutoff=day
    )


def estimate_net_deltas(
    spark: SparkSession, location: str, day: date = YEAR_START
) -> DataFrame:
    """Estimate net weights for movements missing one and, as a holdout set, for all movements from ``day`` on."""
    return unit_weights.estimate_net_deltas(
        *InventoryReports(spark, location).stock_ledger, holdout=day
    )


def depletion_risk(
    spark: SparkSession, location: str, day: date = DEPLETION_START
) -> DataFrame:
    """Return each item's stockout risk for the 31 days from ``day``, with the actual outcome."""
    return depletion.depletion_risk(
        *InventoryReports(spark, location).stock_ledger, cutoff=day
    )


def movement_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Rank anomalous movements that suggest data entry errors or unexplained losses."""
    return anomalies.movement_anomaly_scores(
        *InventoryReports(spark, location).stock_ledger
    )
