"""Incrementally update stored movement totals, reading and writing only the affected items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, isnotnull, lit

from tallybook.operators import sheets
from tallybook.operators.ledger import (
    ITEM_KEY,
    STOCK,
    Ledger,
    combine_totals,
    item_join_key,
    move_totals,
    filter_by_items,
    with_item_key,
)
from tallybook.plans.ingest import append_new_records, get_loaded_table
from tallybook.schemas import PUBLISHED_SCHEMAS, RECORD_ID_SCHEMA
from tallybook.session import run_concurrently, materialized
from tallybook.sources.inputs import Sources
from tallybook.sources.tables import (
    ADDED,
    BucketedLookupTable,
    KeyedTable,
    StoredTable,
    create_empty_df,
)


def get_totals_table(
    spark: SparkSession, location: str, ledger: Ledger = STOCK
) -> KeyedTable:
    """Return a ledger's movement totals table, keyed by lowercase ID."""
    name = f"{ledger.name}_move_totals"
    return KeyedTable(
        spark, f"{location}/{name}", PUBLISHED_SCHEMAS[name], [ledger.move_id]
    )


def index_by_item(
    df: DataFrame, id_column: str, location: str, name: str
) -> BucketedLookupTable:
    """Return a bucketed lookup table for the input ``name``, keyed by ``item``."""
    return BucketedLookupTable(
        with_item_key(df, id_column), ITEM_KEY, f"{location}/_lookups/{name}_by_item"
    )


def add_movements(
    totals: KeyedTable,
    log: BucketedLookupTable,
    ledger: Ledger,
    moves: DataFrame,
    tag: str,
) -> None:
    """Add movements to the stored totals, unless the latest commit already has this ``tag``.

    The first batch is a backfill and reads the full log. Later batches read only the counts for their items.
    """
    if not totals.exists():
        totals.replace(move_totals(moves, log.rows, ledger), tag)
    elif totals.last_tag() != tag:
        counts = log.read_keys(moves.select(item_join_key(ledger.move_id)).distinct())
        with materialized(counts.select(ledger.log_id, "time")) as counts:
            totals.accumulate(
                move_totals(moves, counts, ledger),
                partial(combine_totals, ledger=ledger),
                tag,
            )


def _read_pending_commits(table: StoredTable, offset: int) -> DataFrame:
    pending = [commit for commit in table.commits()[offset:] if commit.kind == ADDED]
    return (
        table.read_commits(pending)
        if pending
        else create_empty_df(table.spark, table.schema)
    )


def _format_progress_tag(counts_offset: int, moves_offset: int) -> str:
    return f"applied-{counts_offset}-{moves_offset}"


def update_stock_totals(
    sources: Sources, records: DataFrame, location: str
) -> DataFrame:
    """Apply delivered counts and movements to the stock totals at ``location``, and return the updated totals.

    The first call initializes the totals from the inputs, which must not change afterwards. Items with only
    new movements are updated incrementally. A recounted item is recomputed, and its row is deleted if no
    movement follows the recount. After initialization, only recounts read the ledger: the first writes a
    bucketed copy, and later ones read only the buckets for their items.

    Delivered records are first staged in tables alongside the totals. The commit that updates the totals also
    records how many of those loads it covers, so an interrupted run never loses or double-counts records.
    """
    spark, (log, moves) = sources.spark, sources.open(STOCK.log, STOCK.moves)
    sources.pin([STOCK.log, STOCK.moves], location)
    totals = get_totals_table(spark, location)
    staged_counts, staged_moves = (
        get_loaded_table(spark, f"{location}/deliveries", sheet)
        for sheet in (STOCK.log, STOCK.moves)
    )
    validated_records = sheets.validate_records(records)
    load_tasks = [
        lambda: append_new_records(
            staged_counts, sheets.parse_valid_records(validated_records, STOCK.log)
        ),
        lambda: append_new_records(
            staged_moves, sheets.parse_valid_records(validated_records, STOCK.moves)
        ),
    ]
    if not totals.exists():
        load_tasks.append(
            lambda: totals.replace(move_totals(moves, log), _format_progress_tag(0, 0))
        )
    run_concurrently(spark, load_tasks)

    tag = _format_progress_tag(
        len(staged_counts.commits()), len(staged_moves.commits())
    )
    if totals.last_tag() != tag:
        keyed_log = index_by_item(log, STOCK.log_id, location, STOCK.log)
        keyed_moves = index_by_item(moves, STOCK.move_id, location, STOCK.moves)
        _apply_pending(totals, keyed_log, keyed_moves, staged_counts, staged_moves, tag)
    return totals.read()


def _apply_pending(
    totals: KeyedTable,
    log: BucketedLookupTable,
    moves: BucketedLookupTable,
    staged_counts: StoredTable,
    staged_moves: StoredTable,
    tag: str,
) -> None:
    counts_offset, moves_offset = map(int, totals.last_tag().split("-")[1:])
    new_counts = _read_pending_commits(staged_counts, counts_offset)
    new_moves = _read_pending_commits(staged_moves, moves_offset)
    affected_keys = (
        new_counts.select(item_join_key(), lit(True).alias("recounted"))
        .union(new_moves.select(item_join_key(), lit(False)))
        .filter(isnotnull(ITEM_KEY))
        .groupBy(ITEM_KEY)
        .agg(bool_or("recounted").alias("recounted"))
    )
    with materialized(affected_keys) as affected_keys:
        recounted_keys = affected_keys.filter("recounted")
        move_only_keys = affected_keys.filter("NOT recounted")
        merged_log = sheets.merge_counts(
            log.read_keys(affected_keys).drop(ITEM_KEY),
            filter_by_items(staged_counts.read(), affected_keys),
        )
        moves_to_aggregate = filter_by_items(new_moves, move_only_keys).drop(
            *RECORD_ID_SCHEMA.names
        )
        if not recounted_keys.isEmpty():
            delivered_moves = filter_by_items(staged_moves.read(), recounted_keys).drop(
                *RECORD_ID_SCHEMA.names
            )
            moves_to_aggregate = moves_to_aggregate.unionByName(
                moves.read_keys(recounted_keys).drop(ITEM_KEY)
            ).unionByName(delivered_moves)
        with materialized(
            merged_log.select("inventory_id", "time")
        ) as merged_log, materialized(moves_to_aggregate) as moves_to_aggregate:
            existing_totals = totals.read_keys(
                move_only_keys.withColumnRenamed(ITEM_KEY, "inventory_id")
            )
            updated_totals = combine_totals(
                existing_totals.unionByName(move_totals(moves_to_aggregate, merged_log))
            )
            totals.upsert(
                updated_totals,
                tag,
                touched=recounted_keys.withColumnRenamed(ITEM_KEY, "inventory_id"),
            )
