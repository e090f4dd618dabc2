"""Apply deliveries to working copies of the inputs.

The original inputs are never modified. The first change to an input creates a working copy under the
``copies`` path, and later changes update that copy. Applying a delivery is idempotent.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tallybook.operators import orders, sheets
from tallybook.operators.ledger import LEDGERS, STOCK, Ledger
from tallybook.plans.ingest import append_new_records, ingest_records, get_loaded_table
from tallybook.plans.refresh import refresh_all
from tallybook.schemas import INPUT_SCHEMAS, SHEET_NAMES, TEXT, build_schema
from tallybook.session import run_concurrently
from tallybook.sources.folders import Folder
from tallybook.sources.inputs import Sources
from tallybook.sources.tables import StoredTable

APPLIED_LOADS = "_applied_loads"


def _load_working_copy(
    sources: Sources, copies: str, name: str
) -> tuple[StoredTable, DataFrame]:
    """Return an input's working table and current rows, using the original input if no copy exists yet."""
    table = StoredTable(
        sources.spark,
        f"{copies}/{name}",
        build_schema(sources[name].schema, action=TEXT),
    )
    return table, table.read().drop("action") if table.exists() else sources[name]


def append_movements(
    sources: Sources, delivered: DataFrame, copies: str, ledger: Ledger = STOCK
) -> DataFrame:
    """Append delivered movements to the stored ledger, and return all movements delivered so far.

    Each row keeps its export ID and row number, which distinguish a redelivered record from a separate
    movement with identical values.
    """
    table = get_loaded_table(sources.spark, copies, ledger.moves)
    if not table.exists():
        table.replace(
            sources[ledger.moves].unionByName(delivered, allowMissingColumns=True)
        )
    else:
        append_new_records(table, delivered)
    return table.read().filter(isnotnull("export_id"))


def upsert_counts(
    sources: Sources, delivered: DataFrame, copies: str, ledger: Ledger = STOCK
) -> DataFrame:
    """Upsert delivered items and recounts into the stored log, and return it with each row's ``action``."""
    table, log = _load_working_copy(sources, copies, ledger.log)
    table.replace(sheets.merge_counts(log, delivered, ledger))
    return table.read()


def upsert_order_lines(
    sources: Sources, delivered: DataFrame, copies: str
) -> DataFrame:
    """Upsert delivered order lines into the stored shipment plan, and return it with each row's ``action``."""
    table, shipments = _load_working_copy(sources, copies, "shipments")
    table.replace(sheets.merge_order_lines(shipments, delivered))
    return table.read()


def clean_ship_dates(sources: Sources, copies: str) -> DataFrame:
    """Clear the malformed ship dates in the stored shipment plan, and return it."""
    table, shipments = _load_working_copy(sources, copies, "shipments")
    table.replace(orders.clean_ship_dates(shipments))
    return table.read().drop("action")


def refresh_from_sheets(
    sources: Sources,
    records: DataFrame,
    output_path: str,
    report_date: date | None = None,
) -> DataFrame:
    """Ingest delivered records, refresh the reports and return the refresh's control totals.

    Under ``output_path``, records are loaded into ``deliveries`` and updated inputs are written to ``inputs``,
    alongside the ``refresh_all`` folders. All records loaded so far are applied, not just the new ones, so the
    result does not depend on delivery order or on where an earlier run stopped. Inputs with no new records
    are skipped. The working copies are derived from the original inputs, which must not change.
    """
    spark = sources.spark
    deliveries_path = f"{output_path}/deliveries"
    copies = f"{output_path}/inputs"
    sources.check(INPUT_SCHEMAS)
    sources.pin(SHEET_NAMES, copies)
    ingest_records(records, deliveries_path)

    handlers = {"shipments": upsert_order_lines}
    for ledger in LEDGERS:
        handlers[ledger.moves] = partial(append_movements, ledger=ledger)
        handlers[ledger.log] = partial(upsert_counts, ledger=ledger)
    applied_loads = Folder(spark, f"{copies}/{APPLIED_LOADS}")

    def apply_deliveries(sheet: str) -> None:
        loaded_table = get_loaded_table(spark, deliveries_path, sheet)
        load_id = f"{sheet}-{len(loaded_table.commits())}"
        if not applied_loads.has(load_id):
            handlers[sheet](sources, loaded_table.read(), copies)
            applied_loads.mark(load_id)

    run_concurrently(spark, [partial(apply_deliveries, sheet) for sheet in SHEET_NAMES])
    return refresh_all(
        Sources(spark, [copies, *sources.locations]), output_path, report_date
    )
