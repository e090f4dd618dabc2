"""Allocate labelled on-hand stock to open orders."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    every,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.dates import pack_date
from tallybook.functions.quantities import clamp_non_negative, null_to_zero, units
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.orders import CUSTOMER_SKU_KEY, with_customer_sku_key
from tallybook.operators.position import in_vault
from tallybook.operators.tiers import SKU
from tallybook.scale.joins import lookup
from tallybook.scale.running import RunningLast, RunningSum, running
from tallybook.session import run_concurrently, materialize

LABELLED_SKU = "cansku_labelled"
_ORDER = (LABELLED_SKU, "po_shipdate", "po_number")

RELEASE = "release"
OUTRANKED = "stock_taken_by_others"
SHORT = "not_enough_stock"
UNMAPPED = "unknown_product"
UNNUMBERED = "no_order_number"


def _nulls_last_sort_key(*names: str) -> Column:
    """Build a struct sort key that orders by the given columns ascending, with nulls last."""
    return struct(
        *[field for name in names for field in (isnull(name).alias(f"no_{name}"), name)]
    )


def _get_demand_lines(
    orders: DataFrame, catalogue: DataFrame, product_map: DataFrame
) -> DataFrame:
    """Return open order lines with a positive quantity, each with the highest labelled SKU it maps to."""
    products = product_map.groupBy(normalize_column("gtin")).agg(
        F.max(LABELLED_SKU).alias(LABELLED_SKU)
    )
    entries = with_customer_sku_key(catalogue).withColumn("gtin", fold("productgtin"))
    skus = (
        lookup(entries, products, "gtin")
        .groupBy(CUSTOMER_SKU_KEY)
        .agg(F.max(LABELLED_SKU).alias(LABELLED_SKU))
    )
    lines = with_customer_sku_key(orders.filter(col("quantity_unit") > 0))
    return lookup(lines, skus, CUSTOMER_SKU_KEY).select(
        LABELLED_SKU, "po_shipdate", normalize_column("po_number"), "quantity_unit"
    )


def _aggregate_supply(position: DataFrame) -> DataFrame:
    on_hand = position.filter(in_vault()).groupBy(col(SKU).alias(LABELLED_SKU))
    return on_hand.agg(units(F.sum("unit_rt")).alias("supply"))


def _with_cumulative_range(rows: DataFrame, amount_col: str, *order: str) -> DataFrame:
    """Add ``start`` and ``end``: the SKU's running total before and after each row, sorted by ``order``."""
    totals = running(
        rows.withColumn("turn", _nulls_last_sort_key(*order)),
        LABELLED_SKU,
        ["turn"],
        {"end": RunningSum(amount_col)},
    )
    bounds = {"start": units(col("end") - col(amount_col)), "end": units("end")}
    return totals.withColumns(bounds).drop("turn")


def _aggregate_sku_orders(
    orders: DataFrame, catalogue: DataFrame, product_map: DataFrame
) -> DataFrame:
    lines = _get_demand_lines(orders, catalogue, product_map).filter(
        isnotnull(LABELLED_SKU)
    )
    return lines.groupBy(*_ORDER).agg(
        units(F.sum("quantity_unit")).alias("ordered_units")
    )


def order_coverage(
    orders: DataFrame, catalogue: DataFrame, product_map: DataFrame, position: DataFrame
) -> DataFrame:
    """Allocate each SKU's in-vault units to its orders by ship date and order number, with undated orders last."""
    demand = materialize(_aggregate_sku_orders(orders, catalogue, product_map))
    demand_ranges = _with_cumulative_range(
        demand, "ordered_units", "po_shipdate", "po_number"
    )
    covered_units = units(
        least("ordered_units", clamp_non_negative(col("supply") - col("start")))
    )
    return lookup(demand_ranges, _aggregate_supply(position), LABELLED_SKU).select(
        *_ORDER,
        "ordered_units",
        covered_units.alias("covered_units"),
        units(col("ordered_units") - covered_units).alias("short_units"),
    )


def fifo_pick_list(
    orders: DataFrame, catalogue: DataFrame, product_map: DataFrame, position: DataFrame
) -> DataFrame:
    """List the items to pick for each order covered by ``order_coverage``, oldest pack date first.

    A SKU's orders and items are each mapped to cumulative unit ranges, and every order-item overlap is a pick.
    Each overlap begins at the start of an order or item range, so one sweep over the start points finds them all
    without a range join between orders and items.
    """
    items = (
        position.filter(in_vault() & isnotnull(SKU))
        .groupBy(col(SKU).alias(LABELLED_SKU), normalize_column("inventory_id"))
        .agg(
            F.min(pack_date(col("pack_on_date"))).alias("pack_date"),
            units(F.sum("unit_rt")).alias("held"),
        )
        .filter(col("held") > 0)
    )
    demand = _aggregate_sku_orders(orders, catalogue, product_map)
    demand, items = run_concurrently(
        orders.sparkSession, [partial(materialize, df) for df in (demand, items)]
    )
    order_starts = _with_cumulative_range(
        demand, "ordered_units", "po_shipdate", "po_number"
    ).select(
        LABELLED_SKU,
        "start",
        struct("po_shipdate", "po_number", "end").alias("next_order"),
    )
    item_starts = _with_cumulative_range(
        items, "held", "pack_date", "inventory_id"
    ).select(
        LABELLED_SKU,
        "start",
        struct("inventory_id", "pack_date", "end").alias("next_item"),
    )
    starts = materialize(
        order_starts.unionByName(item_starts, allowMissingColumns=True)
    )
    forward_fills = {
        "order": RunningLast("next_order"),
        "item": RunningLast("next_item"),
    }
    overlap = units(least("order.end", "item.end") - col("start"))
    return (
        running(
            starts.withColumn("is_item", isnotnull("next_item")),
            LABELLED_SKU,
            ["start", "is_item"],
            forward_fills,
        )
        .filter(isnotnull("order") & isnotnull("item") & (overlap > 0))
        .select(
            LABELLED_SKU,
            "order.po_shipdate",
            "order.po_number",
            "item.inventory_id",
            "item.pack_date",
            overlap.alias("picked_units"),
        )
    )


def _orders_where_all(demand: DataFrame, condition: Column) -> DataFrame:
    return (
        demand.groupBy("po_number")
        .agg(every(condition).alias("holds"))
        .filter("holds")
        .drop("holds")
    )


def _release_greedily(pending: DataFrame) -> DataFrame:
    """Greedily select orders to release by ``priority``, skipping those that the remaining supply cannot fill.

    ``pending`` has one row per order and SKU, with the units ``needed`` and the SKU's ``supply``. The result
    matches sequential processing, but each iteration resolves many orders: it releases every order that can be
    filled even if all pending orders ahead of it are released, then drops those that exceed the remaining supply.
    """
    released_batches = []
    while True:
        cumulative_demand = running(
            pending, LABELLED_SKU, ["priority"], {"claimed": RunningSum("needed")}
        )
        releasable = materialize(
            _orders_where_all(cumulative_demand, col("claimed") <= col("supply"))
        )
        released_batches.append(releasable)
        allocated = (
            lookup(pending, releasable, "po_number", how="semi")
            .groupBy(LABELLED_SKU)
            .agg(F.sum("needed").alias("taken"))
        )
        remaining = (
            lookup(
                lookup(pending, releasable, "po_number", how="anti"),
                allocated,
                LABELLED_SKU,
            )
            .withColumn("supply", units(col("supply") - null_to_zero("taken")))
            .drop("taken")
        )
        fillable = _orders_where_all(remaining, col("needed") <= col("supply"))
        pending = materialize(lookup(remaining, fillable, "po_number", how="semi"))
        if pending.isEmpty():
            return reduce(DataFrame.union, released_batches)


def _get_constrained_demand(demand: DataFrame) -> DataFrame:
    """Return demand for oversubscribed SKUs, the only ones that constrain selection, with each order's priority.

    An order's cost is the sum of its shares of those SKUs' supply, each weighted by the SKU's fraction of unmet
    demand. Costs are bucketed in 5% steps, with a hash as the tie-breaker. This keeps a chain of orders that each
    block the next from requiring one iteration per order.
    """
    constrained_skus = (
        demand.groupBy(LABELLED_SKU, "supply")
        .agg(F.sum("needed").alias("demand"))
        .filter(col("demand") > col("supply"))
        .select(
            LABELLED_SKU,
            (1 - col("supply").cast("double") / col("demand")).alias("unserved"),
        )
    )
    constrained_demand = materialize(
        lookup(demand, constrained_skus, LABELLED_SKU, how="inner")
    )
    weighted_share = col("unserved") * col("needed") / col("supply")
    # Decimal sums do not depend on row order, which keeps the ranking deterministic.
    cost_bucket = F.round(log(1.05, F.sum(weighted_share.cast("decimal(28,24)"))))
    priority = struct(
        cost_bucket.alias("step"), xxhash64("po_number").alias("lot"), "po_number"
    )
    priorities = constrained_demand.groupBy("po_number").agg(priority.alias("priority"))
    return materialize(
        lookup(constrained_demand, priorities, "po_number").drop("unserved")
    )


def complete_order_selection(
    orders: DataFrame, catalogue: DataFrame, product_map: DataFrame, position: DataFrame
) -> DataFrame:
    """Choose the open orders to release so that as many as possible ship complete from in-vault stock.

    Returns one row per order with the ``decision``. Optimal selection is a knapsack problem with one
    dimension per SKU, so a greedy heuristic prioritizes the orders that consume the least scarce stock. No SKU is
    over-allocated, and no unreleased order could be filled from the remaining supply.
    """
    order_skus = (
        _get_demand_lines(orders, catalogue, product_map)
        .groupBy("po_number", LABELLED_SKU)
        .agg(
            units(F.sum("quantity_unit")).alias("needed"),
            count("*").alias("lines"),
            F.min("po_shipdate").alias("due"),
        )
    )
    demand = materialize(
        lookup(order_skus, _aggregate_supply(position), LABELLED_SKU).withColumn(
            "supply", null_to_zero("supply")
        )
    )
    rejection_reason = (
        when(isnull("po_number"), UNNUMBERED)
        .when(bool_or(isnull(LABELLED_SKU)), UNMAPPED)
        .when(bool_or(col("needed") > col("supply")), SHORT)
    )
    summary = demand.groupBy("po_number").agg(
        F.min("due").alias("earliest_shipdate"),
        F.sum("lines").alias("line_count"),
        units(F.sum("needed")).alias("ordered_units"),
        rejection_reason.alias("obstacle"),
    )
    eligible = summary.filter(isnull("obstacle")).select("po_number")
    pending = _get_constrained_demand(
        lookup(demand.drop("lines", "due"), eligible, "po_number", how="semi")
    )
    outranked = (
        pending.select("po_number")
        .subtract(_release_greedily(pending))
        .withColumn("lost", lit(OUTRANKED))
    )

    decision = coalesce("obstacle", "lost", lit(RELEASE))
    return (
        summary.join(outranked, "po_number", "left")
        .withColumns({"released": decision == RELEASE, "decision": decision})
        .drop("obstacle", "lost")
    )
