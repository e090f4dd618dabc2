"""Batch jobs exposed as reports: each writes its tables and returns results read back from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, regexp_extract

from tallybook.operators import sheets
from tallybook.operators.ledger import Ledger, union_ledger_reports
from tallybook.plans import (
    deliveries,
    export,
    incremental,
    ingest,
    period_close,
    refresh,
)
from tallybook.queries.defaults import REPORT_DATE, YEAR_END, YEAR_START
from tallybook.schemas import INPUT_SCHEMAS, PUBLISHED_SCHEMAS, RECORD_ID_SCHEMA
from tallybook.session import materialize, create_scratch_dir
from tallybook.sources.folders import STAGING, SUPERSEDED, Folder
from tallybook.sources.inputs import Sources


def _load_sheet_records(sources: Sources, sheet: str) -> DataFrame:
    return sheets.parse_valid_records(
        sheets.validate_records(sources["sheet_rows"]), sheet
    )


def stock_refresh(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the ten stock tables."""
    return refresh.refresh_stock(
        Sources(spark, location), output or create_scratch_dir(spark), report_date
    )


def supply_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the four supply tables."""
    return refresh.refresh_supply(
        Sources(spark, location), output or create_scratch_dir(spark)
    )


def demand_refresh(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the three tier summaries, then the four demand tables that depend on them."""
    sources = Sources(spark, location)
    output = output or create_scratch_dir(spark)
    sources.check(refresh.JOB_INPUTS["demand"])
    refresh.refresh_tier_summaries(sources, f"{output}/stock", report_date)
    return refresh.refresh_demand(sources, f"{output}/stock", f"{output}/demand")


def refresh_all(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish all eighteen tables in a run that stops after the stock tables and is then restarted."""
    sources = Sources(spark, location)
    output = output or create_scratch_dir(spark)
    refresh.refresh_all(sources, output, report_date, stock_only=True)
    return refresh.refresh_all(sources, output, report_date)


def _count_stored_rows(spark: SparkSession, output: str) -> DataFrame:
    """Count rows per table across all Parquet files under ``output``, including staged and superseded files."""
    job_dirs = [f"{output}/{job}" for job in refresh.JOBS]
    hidden_dirs = [
        f"{path}/{name}"
        for path in job_dirs
        for name in (STAGING, SUPERSEDED)
        if Folder(spark, path).has(name)
    ]
    stored_df = spark.read.schema("unread int").parquet(
        *job_dirs, *hidden_dirs, recursiveFileLookup=True
    )
    table_name = regexp_extract(
        "_metadata.file_path", f".*/({'|'.join(PUBLISHED_SCHEMAS)})/", 1
    )
    return (
        stored_df.select(table_name.alias("table_name"))
        .groupBy("table_name")
        .agg(count("*").alias("stored_rows"))
    )


def replace_published_tables(
    spark: SparkSession,
    location: str,
    previous_date: date = YEAR_END,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish all tables for ``previous_date``, overwrite them for ``report_date``, and count the rows left on disk."""
    sources = Sources(spark, location)
    output = output or create_scratch_dir(spark)
    previous_df = materialize(refresh.refresh_all(sources, output, previous_date))
    return (
        refresh.refresh_all(sources, output, report_date)
        .join(
            previous_df.selectExpr("table_name", "row_count AS previous_rows"),
            "table_name",
        )
        .join(_count_stored_rows(spark, output), "table_name", "left")
        .select(
            "job",
            "table_name",
            "previous_rows",
            "row_count",
            "unit_total",
            "stored_rows",
        )
        .fillna({"stored_rows": 0})
    )


def refresh_from_sheets(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Apply incoming sheet records to copies of the inputs, and publish all eighteen tables from those copies."""
    sources = Sources(spark, location)
    output = output or create_scratch_dir(spark)
    return deliveries.refresh_from_sheets(
        sources, sources["sheet_rows"], output, report_date
    )


def export_stock_reports(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the seven stock reports as CSV files."""
    return export.export_stock_reports(
        Sources(spark, location), output or create_scratch_dir(spark), report_date
    )


def sheet_rejects(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid sheet records with their rejection reasons."""
    return ingest.quarantine_rejects(
        Sources(spark, location)["sheet_rows"], output or create_scratch_dir(spark)
    )


def load_movement_sheets(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append incoming movements to stored copies of both ledgers, and return the appended rows."""
    sources = Sources(spark, location)
    output_dir = output or create_scratch_dir(spark)

    def load_movements(ledger: Ledger) -> DataFrame:
        appended_df = deliveries.append_movements(
            sources, _load_sheet_records(sources, ledger.moves), output_dir, ledger
        )
        tagged_df = appended_df.select(
            *RECORD_ID_SCHEMA.names,
            lit(ledger.moves).alias("sheet"),
            *INPUT_SCHEMAS[ledger.moves].names,
        )
        return tagged_df.withColumnRenamed(ledger.move_id, "inventory_id")

    return union_ledger_reports(spark, load_movements)


def upsert_stock_counts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming items and recounts into a stored copy of the stock log."""
    sources = Sources(spark, location)
    return deliveries.upsert_counts(
        sources,
        _load_sheet_records(sources, "stock_log"),
        output or create_scratch_dir(spark),
    )


def upsert_order_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming order lines and status changes into a stored copy of the shipment plan."""
    sources = Sources(spark, location)
    output_dir = output or create_scratch_dir(spark)
    return deliveries.upsert_order_lines(
        sources, _load_sheet_records(sources, "shipments"), output_dir
    )


def clean_ship_dates(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Clear the malformed ship dates in a stored copy of the shipment plan."""
    return deliveries.clean_ship_dates(
        Sources(spark, location), output or create_scratch_dir(spark)
    )


def incremental_stock_totals(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the stock movement totals, then incrementally update the items affected by incoming records."""
    sources = Sources(spark, location)
    return incremental.update_stock_totals(
        sources, sources["sheet_rows"], output or create_scratch_dir(spark)
    )


def close_stock_period(
    spark: SparkSession,
    location: str,
    cutoff_date: date = YEAR_START,
    output: str | None = None,
) -> DataFrame:
    """Roll up movements before ``cutoff_date`` into new opening counts, and return their balances."""
    log_df = period_close.close_stock_period(
        Sources(spark, location), output or create_scratch_dir(spark), cutoff_date
    )
    measure_cols = ("number_of_unit", "quantity_gram", "gross_weight", "folded_moves")
    return log_df.select("inventory_id", "time", "status", *measure_cols)
