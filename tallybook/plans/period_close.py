"""Period close: roll up old movements into new opening counts so that later runs scan a smaller ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.dates import start_of_day, month_of
from tallybook.operators.snapshots import compute_closing_counts
from tallybook.schemas import DATE, INPUT_SCHEMAS, build_schema
from tallybook.session import run_concurrently
from tallybook.sources.folders import Folder
from tallybook.sources.inputs import CATALOG_PREFIX, ChangedInputError, Sources
from tallybook.sources.tables import StoredTable

CLOSE_TAG_PREFIX = "close-"


def get_archive_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the archive of movements from all periods closed at ``location``, partitioned by ``month``."""
    schema = build_schema(INPUT_SCHEMAS["stock_moves"], month=DATE)
    return StoredTable(
        spark, f"{location}/stock_moves_archive", schema, partition_by=["month"]
    )


def _is_read_from(sources: Sources, input_name: str, table: StoredTable) -> bool:
    address = sources.address(input_name)
    if address.startswith(CATALOG_PREFIX):
        return False
    return (
        Folder(sources.spark, address).uri() == Folder(sources.spark, table.path).uri()
    )


def _list_close_tags(table: StoredTable) -> list[str]:
    return [
        commit.tag
        for commit in table.commits()
        if commit.tag.startswith(CLOSE_TAG_PREFIX)
    ]


def close_stock_period(sources: Sources, output: str, cutoff_date: date) -> DataFrame:
    """Close the stock ledger up to ``cutoff_date`` (exclusive) and return the new stock log.

    Writes three tables at ``output``: ``stock_log`` with one count per item, ``stock_moves`` with the movements
    that are undated or on or after the cutoff, and an archive of all earlier movements, partitioned by month.
    ``output`` can be used as the input of later runs, including the next close.

    A close is identified by its cutoff date and input fingerprint. A restart writes only the missing tables.
    The live ledger is written last, so no movement is removed before it has been both rolled up and archived.
    If the inputs have changed, the close is recomputed and only movements missing from the archive are appended.
    An in-place close (one that reads from ``output``) cannot be recomputed once started, and rejects a changed
    ledger. The cutoff must not be earlier than that of an archived close.
    """
    spark = sources.spark
    log = sources["stock_log"]
    moves = sources["stock_moves"]
    is_closed = (col("time") < start_of_day(cutoff_date)).eqNullSafe(True)
    closing_counts = compute_closing_counts(log, moves, cutoff_date)
    log_table = StoredTable(spark, f"{output}/stock_log", closing_counts.schema)
    archive_table = get_archive_table(spark, output)
    ledger_table = StoredTable(spark, f"{output}/stock_moves")

    log_in_place = _is_read_from(sources, "stock_log", log_table)
    ledger_in_place = _is_read_from(sources, "stock_moves", ledger_table)
    period_prefix = f"{CLOSE_TAG_PREFIX}{cutoff_date}"
    tag = f"{period_prefix}-{sources.fingerprint(['stock_moves'] if log_in_place else ['stock_moves', 'stock_log'])}"
    if any(
        archived_tag[: len(period_prefix)] > period_prefix
        for archived_tag in _list_close_tags(archive_table)
    ):
        raise ChangedInputError(
            f"{output} has been closed at a later day than {cutoff_date}"
        )
    pending_tags = {
        *_list_close_tags(log_table)[-1:],
        *_list_close_tags(archive_table)[-1:],
    } - {*_list_close_tags(ledger_table)}
    if (log_in_place or ledger_in_place) and pending_tags - {tag}:
        raise ChangedInputError(
            f"a close at {output} was begun for another day or ledger; finish that one first"
        )
    if ledger_in_place and (ledger_table.last_tag() or "").startswith(period_prefix):
        return log_table.read()

    moves_to_archive = moves.filter(is_closed).withColumn("month", month_of("time"))
    # Earlier closes already removed archived movements from their output ledger. Other ledgers may still have them.
    if archive_table.exists() and not ledger_in_place:
        moves_to_archive = moves_to_archive.exceptAll(archive_table.read())
    # Rebalance to write few files per month while still splitting any month that is too large for one task.
    moves_to_archive = moves_to_archive.hint("rebalance", "month")
    writes = {
        log_table: lambda: log_table.replace(closing_counts, tag),
        archive_table: lambda: archive_table.append(moves_to_archive, tag),
    }
    run_concurrently(
        spark,
        [
            write
            for table, write in writes.items()
            if _list_close_tags(table)[-1:] != [tag]
        ],
    )
    if _list_close_tags(ledger_table)[-1:] != [tag]:
        ledger_table.replace(moves.filter(~is_closed), tag)
    return log_table.read()
