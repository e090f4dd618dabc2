"""Streaming jobs for ledger movements: running totals, daily flows, the stock report and low-stock alerts.

Each job needs its own ``location``. Per-item state is stored in tables rather than in executor memory.
The first micro-batch processes the backlog against full tables. Later batches read only the buckets containing
their keys, from the state tables and from copies of the other inputs, and write only those keys. The other inputs
must be static; after new stock counts, restart with a new location. The report date may change between runs.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.text import fold
from tallybook.operators import activity, demand, position
from tallybook.operators.ledger import ITEM_KEY, STOCK, SUPPLY, Ledger, with_item_key
from tallybook.operators.tiers import LABELLED, SKU
from tallybook.plans.incremental import add_movements, index_by_item, get_totals_table
from tallybook.schemas import (
    DATE,
    GRAMS,
    NUMBER,
    PUBLISHED_SCHEMAS,
    TEXT,
    UNITS,
    build_schema,
)
from tallybook.session import materialized
from tallybook.sources.tables import BucketedLookupTable, KeyedTable
from tallybook.streaming.runner import start

DAILY_FLOW_SCHEMA = build_schema(
    ledger=TEXT,
    move_date=DATE,
    move_count=NUMBER,
    units_in=UNITS,
    units_out=UNITS,
    gross_in=GRAMS,
    gross_out=GRAMS,
)
# Movements are pre-aggregated by day before the shuffle, so this need not scale with ledger size.
DAILY_FLOW_PARTITIONS = 4
ALERTS_SCHEMA = build_schema(
    productgtin=TEXT,
    threshold_qty_unit=UNITS,
    labelled_units=UNITS,
    deficit_units=UNITS,
)


def get_daily_flow_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table maintained by ``stream_daily_flow``."""
    return KeyedTable(
        spark, f"{location}/daily_flow", DAILY_FLOW_SCHEMA, ["ledger", "move_date"]
    )


def get_report_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the stock report table maintained by ``stream_stock_report``, keyed by item."""
    return KeyedTable(
        spark,
        f"{location}/stock_report",
        build_schema(PUBLISHED_SCHEMAS["stock_report"], item=TEXT),
        [ITEM_KEY],
    )


def get_alerts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of open alerts maintained by ``stream_low_stock_alerts``."""
    return KeyedTable(
        spark, f"{location}/low_stock_alerts", ALERTS_SCHEMA, ["productgtin"]
    )


def stream_move_totals(
    moves: DataFrame,
    log: DataFrame,
    location: str,
    ledger: Ledger = STOCK,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update a ledger's movement totals in the table from ``incremental.get_totals_table``."""
    totals_table = get_totals_table(log.sparkSession, location, ledger)
    counts_by_item = index_by_item(
        log.select(ledger.log_id, "time"), ledger.log_id, location, ledger.log
    )
    return start(
        moves,
        partial(add_movements, totals_table, counts_by_item, ledger),
        location,
        every,
    )


def stream_daily_flow(
    stock_moves: DataFrame,
    supply_moves: DataFrame,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily flows of both ledgers. State is one row per ledger and calendar day."""
    table = get_daily_flow_table(stock_moves.sparkSession, location)
    deltas = activity.ledger_deltas(stock_moves, STOCK).union(
        activity.ledger_deltas(supply_moves, SUPPLY)
    )
    # Each batch contains the full totals for the days that changed, so the upsert is idempotent.
    return start(
        activity.daily_flow(deltas), table.upsert, location, every, output_mode="update"
    )


def _build_report_rows(
    log: DataFrame, totals: DataFrame, report_date: date
) -> DataFrame:
    return with_item_key(
        position.stock_report(position.live_stock(log, totals, report_date))
    )


def _select_item_keys(totals: DataFrame) -> DataFrame:
    return totals.select(col("inventory_id").alias(ITEM_KEY))


def _overwrite_if_stale(
    table: KeyedTable, report_date: date, build_rows: Callable[[], DataFrame]
) -> None:
    """Overwrite the table unless its last full refresh was for this date, which affects even items with no movements."""
    date_tags = [
        commit.tag for commit in table.commits() if commit.tag.startswith("as-of-")
    ]
    if date_tags[-1:] != [f"as-of-{report_date}"]:
        table.replace(build_rows(), f"as-of-{report_date}")


def stream_stock_report(
    moves: DataFrame,
    log: DataFrame,
    location: str,
    report_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the stock report. An item dropped as empty and idle reappears on its next movement.

    The report is initialized from the stock counts alone. The first batch contains the backlog, which affects
    nearly every item, so it overwrites the report. Later batches upsert only the items whose totals changed.
    """
    spark = log.sparkSession
    counts_by_item = index_by_item(log, STOCK.log_id, location, STOCK.log)
    totals_table = get_totals_table(spark, location)
    report_table = get_report_table(spark, location)
    _overwrite_if_stale(
        report_table,
        report_date,
        lambda: _build_report_rows(log, totals_table.read(), report_date),
    )

    def apply_batch(batch_df: DataFrame, tag: str) -> None:
        add_movements(totals_table, counts_by_item, STOCK, batch_df, tag)
        if report_table.last_tag() == tag:
            return
        changed_totals = totals_table.read_last_change()
        if len(totals_table.commits()) == 1:
            report_table.replace(
                _build_report_rows(log, changed_totals, report_date), tag
            )
        else:
            item_keys = _select_item_keys(changed_totals)
            report_table.upsert(
                _build_report_rows(
                    counts_by_item.read_keys(item_keys), changed_totals, report_date
                ),
                tag,
                touched=item_keys,
            )

    return start(moves, apply_batch, location, every)


def stream_low_stock_alerts(
    moves: DataFrame,
    log: DataFrame,
    product_map: DataFrame,
    forecast: DataFrame,
    location: str,
    report_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Open, update and clear an alert for each product as its labelled stock crosses its threshold.

    After the first batch, alerts are recomputed only for products whose items have new movements.
    """
    spark = log.sparkSession
    counts_by_item = index_by_item(log, STOCK.log_id, location, STOCK.log)
    totals_table = get_totals_table(spark, location)
    alerts_table = get_alerts_table(spark, location)
    labelled_skus = demand.product_skus(product_map, [LABELLED])
    lookup_dir = f"{location}/_lookups"
    products_by_sku = BucketedLookupTable(
        labelled_skus, SKU, f"{lookup_dir}/products_by_sku"
    )
    skus_by_product = BucketedLookupTable(
        labelled_skus, "gtin", f"{lookup_dir}/skus_by_product"
    )
    counts_by_sku = BucketedLookupTable(
        counts_by_item.rows, SKU, f"{lookup_dir}/{STOCK.log}_by_sku"
    )
    thresholds = BucketedLookupTable(
        forecast.withColumn("gtin", fold("product_gtin")),
        "gtin",
        f"{lookup_dir}/thresholds",
    )

    def compute_all_alerts() -> DataFrame:
        return demand.low_stock_alerts(
            _build_report_rows(log, totals_table.read(), report_date),
            labelled_skus,
            forecast,
        )

    def update_alerts(item_keys: DataFrame, tag: str) -> None:
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(df))

            changed_skus = materialize(
                counts_by_item.read_keys(item_keys).select(SKU).distinct()
            )
            affected_products = materialize(
                products_by_sku.read_keys(changed_skus).select("gtin").distinct()
            )
            affected_skus = materialize(skus_by_product.read_keys(affected_products))
            stock_counts = materialize(
                counts_by_sku.read_keys(affected_skus.select(SKU).distinct())
            )
            item_totals = totals_table.read_keys(
                stock_counts.select(ITEM_KEY).distinct().toDF("inventory_id")
            )
            report = _build_report_rows(stock_counts, item_totals, report_date)
            open_alerts = demand.low_stock_alerts(
                report, affected_skus, thresholds.read_keys(affected_products)
            )
            alerts_table.upsert(
                open_alerts, tag, touched=affected_products.toDF("productgtin")
            )

    def apply_batch(batch_df: DataFrame, tag: str) -> None:
        add_movements(totals_table, counts_by_item, STOCK, batch_df, tag)
        if len(totals_table.commits()) == 1:
            alerts_table.replace(compute_all_alerts(), tag)
        else:
            update_alerts(_select_item_keys(totals_table.read_last_change()), tag)

    _overwrite_if_stale(alerts_table, report_date, compute_all_alerts)
    return start(moves, apply_batch, location, every)
