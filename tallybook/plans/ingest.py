"""Ingest spreadsheet exports into typed tables and report record counts by outcome.

Each record is written to exactly one table at the given location: its sheet's table, ``quarantine`` or
``skipped``. Writes are idempotent because records already in a table are ignored, so an export can be
redelivered, or an interrupted load restarted, at any time.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallybook.functions.quantities import total, units
from tallybook.operators import sheets
from tallybook.operators.sheets import LOADED, OUTCOMES, REJECTED, SKIPPED
from tallybook.scale.joins import lookup
from tallybook.schemas import (
    INPUT_SCHEMAS,
    RECORD_ID_SCHEMA,
    SHEET_ROWS_SCHEMA,
    SHEET_NAMES,
    without,
)
from tallybook.session import run_concurrently, materialized
from tallybook.sources.exports import read_exports
from tallybook.sources.tables import StoredTable

_UNIT_COLUMNS = ("number_of_unit", "quantity_change_unit", "quantity_unit")


def get_loaded_table(spark: SparkSession, location: str, sheet: str) -> StoredTable:
    """Return the table of typed records for a sheet."""
    return StoredTable(spark, f"{location}/{sheet}", sheets.get_loaded_schema(sheet))


def get_quarantine_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of rejected records, with their raw text and rejection reason."""
    return StoredTable(spark, f"{location}/quarantine", sheets.QUARANTINE_SCHEMA)


def get_skipped_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of skipped header and blank records."""
    return StoredTable(
        spark, f"{location}/skipped", without(SHEET_ROWS_SCHEMA, "csv_text")
    )


def append_new_records(table: StoredTable, records: DataFrame) -> None:
    """Append the records that are not already in the table, keyed by export ID and row number."""
    if not table.exists():
        table.append(records)
        return
    # The range filter uses Parquet statistics to skip files from other exports, regardless of history size.
    min_export_id, max_export_id = records.agg(
        F.min("export_id"), F.max("export_id")
    ).first()
    keys_in_range = (
        table.read()
        .select(*RECORD_ID_SCHEMA.names)
        .filter(col("export_id").between(min_export_id, max_export_id))
    )
    existing_keys = lookup(
        keys_in_range, records.select("export_id").distinct(), "export_id", how="semi"
    )
    with materialized(
        records.join(existing_keys, RECORD_ID_SCHEMA.names, "anti")
    ) as new_records:
        if not new_records.isEmpty():
            table.append(new_records)


def quarantine_rejects(records: DataFrame, location: str) -> DataFrame:
    """Quarantine invalid records without loading the valid ones, and return the full quarantine table."""
    table = get_quarantine_table(records.sparkSession, location)
    append_new_records(
        table, sheets.get_rejected_records(sheets.validate_records(records))
    )
    return table.read()


def ingest_records(records: DataFrame, location: str) -> None:
    """Validate the records once and append each to its target table."""
    spark = records.sparkSession
    with materialized(sheets.validate_records(records)) as validated_df:
        writes = [
            (
                get_loaded_table(spark, location, sheet),
                sheets.parse_valid_records(validated_df, sheet),
            )
            for sheet in SHEET_NAMES
        ]
        writes.append(
            (
                get_quarantine_table(spark, location),
                sheets.get_rejected_records(validated_df),
            )
        )
        writes.append(
            (
                get_skipped_table(spark, location),
                validated_df.filter(col("outcome") == SKIPPED),
            )
        )
        run_concurrently(
            spark, [partial(append_new_records, table, df) for table, df in writes]
        )


def ingest_sheets(spark: SparkSession, exports_dir: str, location: str) -> DataFrame:
    """Ingest the CSV files in ``exports_dir`` and return a load summary for every export ingested so far."""
    ingest_records(read_exports(spark, exports_dir), location)
    return summarize_loads_by_export(spark, location)


def _read_stored_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the export ID, sheet, outcome and units of every record in the stored tables."""
    dfs = [
        table.read().selectExpr(
            "export_id", "sheet", f"'{outcome}' AS outcome", "NULL AS units"
        )
        for outcome, table in (
            (SKIPPED, get_skipped_table(spark, location)),
            (REJECTED, get_quarantine_table(spark, location)),
        )
    ]
    for sheet in SHEET_NAMES:
        (unit_column,) = set(_UNIT_COLUMNS) & set(INPUT_SCHEMAS[sheet].names)
        loaded_df = get_loaded_table(spark, location, sheet).read()
        dfs.append(
            loaded_df.selectExpr("export_id", f"'{sheet}'", f"'{LOADED}'", unit_column)
        )
    return reduce(DataFrame.union, dfs)


def summarize_loads_by_export(spark: SparkSession, location: str) -> DataFrame:
    """Count the skipped, loaded and rejected records per export."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return (
        _read_stored_records(spark, location).groupBy("export_id", "sheet").agg(*counts)
    )


def summarize_loads_by_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Count the loaded and rejected records per sheet, and sum the units of the loaded records."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (LOADED, REJECTED)
    ]
    records = _read_stored_records(spark, location).filter(col("outcome") != SKIPPED)
    return records.groupBy("sheet").agg(
        *counts, units(total("units")).alias("unit_total")
    )
