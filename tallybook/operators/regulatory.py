"""The monthly inventory return that a licensed producer files with its regulator."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallybook.functions.dates import month_of, parse_ship_date
from tallybook.functions.quantities import grams, total, units
from tallybook.functions.text import fold
from tallybook.operators.history import ON_SITE, carry_forward, physical_flows
from tallybook.operators.orders import SHIPPED
from tallybook.operators.tiers import LABELLED, SKU, with_inventory_class

_FLOWS = ("produced", "received", "withdrawn", "adjusted")
_MEASURES = {"units": units, "net": grams}
_ITEM_COUNTS = ("closing_items", "overdrawn_items")


def _get_shipped_lines(shipments: DataFrame, before: date) -> DataFrame:
    """Return the order lines shipped before the cutoff date, all attributed to on-site labelled stock."""
    return (
        shipments.withColumn("day", parse_ship_date(col("po_shipdate")))
        .filter((fold("status") == SHIPPED) & (col("day") < lit(before)))
        .select(
            lit(LABELLED).alias("inventory_class"),
            lit(ON_SITE).alias("site"),
            month_of("day").alias("month_start"),
            col("quantity_unit").alias("shipped_units"),
        )
    )


def build_regulatory_stock_return(
    log: DataFrame,
    movements: DataFrame,
    product_map: DataFrame,
    shipments: DataFrame,
    before: date,
) -> DataFrame:
    """Build a roll-forward of all stock by month, inventory class and site, in units and net grams.

    For both measures, opening + produced + received - withdrawn + adjusted = closing, and each opening balance
    equals the previous month's closing balance. ``produced`` is the first count of new items, ``received`` and
    ``withdrawn`` are movements, and ``adjusted`` covers gains, losses and transfers from recounts, plus write-offs
    of closed items. Weights are imputed for unit-only movements; see ``history.physical_flows``. Unmapped SKUs
    are reported as ``unclassified``, and items without a known status are assigned to the ``unknown`` site.

    The output includes two checks. ``unshipped_units`` is labelled stock withdrawn without a corresponding
    shipped order line (negative if more was shipped than withdrawn), and ``overdrawn_items``
    counts the items that close the month with a negative balance.
    """
    flows = (
        with_inventory_class(physical_flows(log, movements, before), product_map)
        .withColumnRenamed("period", "month_start")
        .drop(SKU)
        .unionByName(_get_shipped_lines(shipments, before), allowMissingColumns=True)
    )
    group_keys = ("month_start", "inventory_class", "site")
    monthly_changes = flows.groupBy(*group_keys).agg(
        *[total(name).alias(name) for name in flows.columns if name not in group_keys]
    )
    balance_cols = [*_ITEM_COUNTS, *[f"closing_{measure}" for measure in _MEASURES]]
    account_changes = monthly_changes.withColumn(
        "account", struct(*group_keys[1:])
    ).drop(*group_keys[1:])
    monthly_balances = carry_forward(
        account_changes,
        "account",
        "month_start",
        "month",
        before - timedelta(days=1),
        balance_cols,
    )

    report_cols = []
    for measure, cast_fn in _MEASURES.items():
        col_names = [f"{metric}_{measure}" for metric in (*_FLOWS, "closing")]
        produced, received, withdrawn, adjusted, closing = map(col, col_names)
        report_cols.append(
            cast_fn(closing - adjusted + withdrawn - received - produced).alias(
                f"opening_{measure}"
            )
        )
        report_cols += [cast_fn(col(name)).alias(name) for name in col_names]
    is_shippable = (col("inventory_class") == LABELLED) & (col("site") == ON_SITE)
    unshipped_units = when(is_shippable, col("withdrawn_units") - col("shipped_units"))
    return (
        monthly_balances.select("*", "account.*")
        .select(
            *group_keys,
            *report_cols,
            units("shipped_units").alias("shipped_units"),
            units(unshipped_units).alias("unshipped_units"),
            *_ITEM_COUNTS,
        )
        .orderBy(*group_keys)
    )
