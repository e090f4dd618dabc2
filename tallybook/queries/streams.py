"""Streaming jobs exposed as reports: each processes the available input files and returns its output table.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files; it fails
if any of its static inputs has changed. Pass a trigger interval as ``every`` to poll continuously instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.ledger import SUPPLY
from tallybook.plans.incremental import get_totals_table
from tallybook.plans.ingest import summarize_loads_by_sheet
from tallybook.queries.defaults import REPORT_DATE
from tallybook.session import create_scratch_dir
from tallybook.sources.inputs import Sources
from tallybook.streaming import ledgers, orders, sheets
from tallybook.streaming.runner import read_input_stream, create_streaming_session


def _prepare_static_inputs(
    spark: SparkSession, location: str, output: str | None, *table_names: str
) -> tuple[list[DataFrame], str]:
    """Return the static inputs and the output directory, pinning the inputs if ``output`` is given."""
    sources = Sources(spark, location)
    if output:
        sources.pin(table_names, output)
    return sources.open(*table_names), output or create_scratch_dir(spark)


def stream_sheet_ingest(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming spreadsheet records exactly once and return a load summary per sheet."""
    output = output or create_scratch_dir(spark)
    sheets.stream_sheet_ingest(
        read_input_stream(spark, location, "sheet_rows"), output, every
    ).awaitTermination()
    return summarize_loads_by_sheet(spark, output)


def stream_stock_position(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the stock report from the movement stream and return its balances."""
    (stock_log,), output = _prepare_static_inputs(spark, location, output, "stock_log")
    moves = read_input_stream(spark, location, "stock_moves")
    ledgers.stream_stock_report(
        moves, stock_log, output, report_date, every
    ).awaitTermination()
    dimension_columns = (
        "inventory_id",
        "product_status",
        "location",
        "internal_cansku",
    )
    balance_columns = ("quantity_unit", "gross_weight", "net_weight", "check_time")
    return (
        ledgers.get_report_table(spark, output)
        .read()
        .select(*dimension_columns, *balance_columns)
    )


def stream_supply_totals(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each supply item's movement totals from the movement stream."""
    (supply_log,), output = _prepare_static_inputs(
        spark, location, output, "supply_log"
    )
    moves = read_input_stream(spark, location, "supply_moves")
    ledgers.stream_move_totals(
        moves, supply_log, output, SUPPLY, every
    ).awaitTermination()
    return get_totals_table(spark, output, SUPPLY).read()


def stream_daily_flow(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate daily inbound and outbound quantities from the stock and supply movement streams."""
    output = output or create_scratch_dir(spark)
    session = create_streaming_session(spark, ledgers.DAILY_FLOW_PARTITIONS)
    stock_moves, supply_moves = (
        read_input_stream(session, location, name)
        for name in ("stock_moves", "supply_moves")
    )
    ledgers.stream_daily_flow(
        stock_moves, supply_moves, output, every
    ).awaitTermination()
    return ledgers.get_daily_flow_table(spark, output).read()


def stream_low_stock_alerts(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise and clear low-stock alerts from the movement stream and return the open alerts."""
    static_inputs, output = _prepare_static_inputs(
        spark, location, output, "stock_log", "product_map", "forecast"
    )
    moves = read_input_stream(spark, location, "stock_moves")
    ledgers.stream_low_stock_alerts(
        moves, *static_inputs, output, report_date, every
    ).awaitTermination()
    return ledgers.get_alerts_table(spark, output).read()


def stream_order_summary(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the open-order summary from the order line stream."""
    (catalogue,), output = _prepare_static_inputs(
        spark, location, output, "customer_skus"
    )
    order_lines = read_input_stream(spark, location, "shipments")
    orders.stream_order_summary(
        order_lines, catalogue, output, every
    ).awaitTermination()
    return orders.read_order_summary(spark, output)
