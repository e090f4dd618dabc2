"""Streaming job that incrementally updates the open-order summary from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators import orders
from tallybook.schemas import PUBLISHED_SCHEMAS, TEXT, build_schema
from tallybook.sources.tables import BucketedLookupTable, KeyedTable
from tallybook.streaming.runner import start


def _get_order_groups_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = build_schema(
        build_schema(**{orders.SUMMARY_GROUP: TEXT}), PUBLISHED_SCHEMAS["order_summary"]
    )
    return KeyedTable(spark, f"{location}/order_groups", schema, [orders.SUMMARY_GROUP])


def stream_order_summary(
    shipments: DataFrame, catalogue: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming open order lines into their summary groups. Lines are treated as append-only."""
    table = _get_order_groups_table(catalogue.sparkSession, location)
    catalogue_lookup = BucketedLookupTable(
        orders.with_customer_sku_key(catalogue),
        orders.CUSTOMER_SKU_KEY,
        f"{location}/_lookups/catalogue",
    )

    def apply_batch(batch_df: DataFrame, tag: str) -> None:
        open_lines = orders.with_customer_sku_key(orders.open_orders(batch_df))
        # The first batch contains the backlog, so it needs the full catalogue.
        batch_catalogue = (
            catalogue_lookup.read_keys(
                open_lines.select(orders.CUSTOMER_SKU_KEY).distinct()
            )
            if table.exists()
            else catalogue
        )
        table.accumulate(
            orders.order_groups(open_lines, batch_catalogue),
            orders.combine_order_groups,
            tag,
        )

    return start(shipments, apply_batch, location, every)


def read_order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Read the order summary as of the last completed batch."""
    return orders.distinct_summary(_get_order_groups_table(spark, location).read())
