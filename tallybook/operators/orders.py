"""Filter open purchase-order lines, map them to products and aggregate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    lit,
    trunc,
    when,
)

from tallybook.functions.dates import (
    days_until,
    matches_ship_date_format,
    parse_ship_date,
)
from tallybook.functions.quantities import total, units
from tallybook.functions.text import (
    fold,
    normalize_column,
    greatest_text,
    product_barcode,
)
from tallybook.scale.joins import lookup
from tallybook.scale.sorting import sort_evenly
from tallybook.schemas import PUBLISHED_SCHEMAS

# Normalized status values for open and shipped order lines.
NOT_STARTED, SHIPPED = "not started", "shipped"

# Internal columns: the normalized customer SKU join key and the order summary's grouping key.
CUSTOMER_SKU_KEY = "customer_sku"
SUMMARY_GROUP = "summary_group"


def with_customer_sku_key(df: DataFrame) -> DataFrame:
    """Add the normalized customer SKU used to join order lines to the catalogue."""
    return df.withColumn(CUSTOMER_SKU_KEY, fold("customersku"))


def sku_products(catalogue: DataFrame) -> DataFrame:
    """Return one ``productgtin`` per customer SKU: its maximum ``product_barcode`` in the catalogue."""
    max_barcode = F.max(product_barcode("productgtin")).alias("productgtin")
    return with_customer_sku_key(catalogue).groupBy(CUSTOMER_SKU_KEY).agg(max_barcode)


def clean_ship_dates(shipments: DataFrame) -> DataFrame:
    """Set ship dates that do not match the ``yyyy-MM-dd`` format to null. No rows are dropped."""
    raw_date = col("po_shipdate")
    return shipments.withColumn(
        "po_shipdate", when(matches_ship_date_format(raw_date), raw_date)
    )


def open_orders(shipments: DataFrame) -> DataFrame:
    """Return the order lines that have not been started. Invalid ship dates become null."""
    return (
        shipments.filter(fold("status") == NOT_STARTED)
        .withColumn("po_shipdate", parse_ship_date(col("po_shipdate")))
        .withColumnsRenamed({"excisedfor": "cra", "shipto": "receiver"})
        .select(*PUBLISHED_SCHEMAS["open_orders"].names)
    )


def order_details(orders: DataFrame) -> DataFrame:
    """Return open lines for the packing floor, sorted descending by concatenated product name and excise region."""
    sort_key = fold(concat("product_name", "cra")).desc_nulls_last()
    return sort_evenly(orders, sort_key, "po_shipdate", "po_number").select(
        *PUBLISHED_SCHEMAS["order_details"].names
    )


def resolve_customer_skus(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich open lines with barcodes and case size, producing one row per matching catalogue row.

    Lines whose SKU is not in the catalogue are dropped; ``quality.summarize_unmapped_orders`` reports them.
    """
    sku_lookup = with_customer_sku_key(catalogue).drop("customersku")
    order_lines = orders.select(
        "po_number",
        "po_shipdate",
        "customersku",
        "product_name",
        "quantity_unit",
        "cases",
    )
    return lookup(
        with_customer_sku_key(order_lines), sku_lookup, CUSTOMER_SKU_KEY, how="inner"
    ).drop(CUSTOMER_SKU_KEY)


def order_groups(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the unformatted order summary, with one row per ``summary_group``.

    Both sides are pre-aggregated before the join, so duplicate order lines and catalogue rows multiply the
    quantities instead of causing row fan-out.
    """
    order_totals = (
        with_customer_sku_key(orders)
        .groupBy(CUSTOMER_SKU_KEY, "product_name")
        .agg(
            F.min("po_shipdate").alias("earliest_shipdate"),
            F.max("po_shipdate").alias("latest_shipdate"),
            units(F.sum("quantity_unit")).alias("quantity_unit"),
            units(F.sum("cases")).alias("cases"),
        )
    )
    sku_lookup = (
        with_customer_sku_key(catalogue)
        .groupBy(CUSTOMER_SKU_KEY, "casegtin")
        .agg(
            count("*").alias("listings"),
            greatest_text("productgtin"),
            F.max("case_size").alias("case_size"),
        )
    )
    partial_totals = lookup(
        order_totals, sku_lookup, CUSTOMER_SKU_KEY, how="inner"
    ).withColumns(
        {
            SUMMARY_GROUP: fold(concat("product_name", "casegtin")),
            "quantity_unit": units(col("quantity_unit") * col("listings")),
            "cases": units(col("cases") * col("listings")),
        }
    )
    return combine_order_groups(partial_totals)


def combine_order_groups(parts: DataFrame) -> DataFrame:
    """Merge partial totals that belong to the same ``summary_group``."""
    return parts.groupBy(SUMMARY_GROUP).agg(
        F.min("earliest_shipdate").alias("earliest_shipdate"),
        F.max("latest_shipdate").alias("latest_shipdate"),
        *map(greatest_text, ("productgtin", "casegtin", "product_name")),
        units(F.sum("quantity_unit")).alias("quantity_unit"),
        F.max("case_size").alias("case_size"),
        units(F.sum("cases")).alias("cases"),
    )


def distinct_summary(groups: DataFrame) -> DataFrame:
    """Format order groups for publication and deduplicate identical rows.

    The leading apostrophe makes spreadsheets treat the case barcode as text.
    """
    formatted = groups.withColumn("casegtin", concat(lit("'"), "casegtin"))
    return formatted.drop(SUMMARY_GROUP).distinct()


def order_summary(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate open lines by product name and case barcode.

    The grouping key concatenates the name and the barcode, so all lines where either is null collapse into one
    row, regardless of product. ``demand.demand_by_gtin`` reports the units that this misattributes.
    """
    return distinct_summary(order_groups(orders, catalogue))


def order_backlog(orders: DataFrame, report_date: date) -> DataFrame:
    """Sum open, overdue, upcoming and undated units per distributor and receiver."""
    due_date = col("po_shipdate")
    as_of_date = lit(report_date)
    measure_filters = {
        "open_units": None,
        "overdue_units": due_date < as_of_date,
        "upcoming_units": due_date >= as_of_date,
        "undated_units": due_date.isNull(),
    }
    return orders.groupBy(
        normalize_column("distributor_stream"), normalize_column("receiver")
    ).agg(
        count_distinct(fold("po_number")).alias("order_count"),
        count("*").alias("line_count"),
        *[
            units(total("quantity_unit", condition)).alias(name)
            for name, condition in measure_filters.items()
        ],
        days_until(report_date, F.min(when(due_date < as_of_date, due_date))).alias(
            "max_days_overdue"
        ),
    )


def excise_demand(orders: DataFrame) -> DataFrame:
    """Sum open units per excise region and week, with a running total. Undated lines are accumulated last."""
    weekly_totals = orders.groupBy(
        normalize_column("cra"), trunc("po_shipdate", "week").alias("week_start")
    ).agg(
        count("*").alias("line_count"),
        units(total("quantity_unit")).alias("quantity_unit"),
        units(total("cases")).alias("cases"),
    )
    # Each region's window partition has at most one row per calendar week, regardless of its line count.
    cumulative_window = (
        Window.partitionBy("cra")
        .orderBy(asc_nulls_last("week_start"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly_totals.withColumn(
        "cumulative_units", units(F.sum("quantity_unit").over(cumulative_window))
    )
