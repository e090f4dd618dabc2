"""Historical stock reports derived from the stock card."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from tallybook.functions.dates import day_of, month_of
from tallybook.functions.quantities import (
    clamp_non_negative,
    from_hundredths,
    grams,
    sum_inflow,
    sum_outflow,
    total,
    units,
)
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.card import Balance, StockCard
from tallybook.operators.ledger import ITEM_KEY, filter_recounted_items
from tallybook.operators.position import ACTIVE, CLOSED, HELD_OUTSIDE
from tallybook.operators.tiers import SKU
from tallybook.scale.running import RunningLast

ON_SITE = "on-site"
OFF_SITE = "off-site"
UNKNOWN_SITE = "unknown"


def _as_units(name: str, hundredths: Column | None = None) -> Column:
    return units(from_hundredths(name if hundredths is None else hundredths)).alias(
        name
    )


def _as_grams(name: str, hundredths: Column | None = None) -> Column:
    return grams(from_hundredths(name if hundredths is None else hundredths)).alias(
        name
    )


def carry_forward(
    deltas: DataFrame,
    key_col: str,
    period_col: str,
    step: str,
    end_date: date,
    balance_cols: list[str],
) -> DataFrame:
    """Accumulate ``balance_cols`` into closing balances and forward-fill missing periods through ``end_date``.

    ``deltas`` has at most one row per key and period (``step`` is ``day`` or ``month``), so the number of periods
    bounds each window partition. Its other columns are flows, which are 0 in periods with no activity.
    """
    window = Window.partitionBy(key_col).orderBy(period_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill_until = coalesce(date_sub(lead(period_col).over(window), 1), lit(end_date))
    flow_cols = [
        name
        for name in deltas.columns
        if name not in (key_col, period_col, *balance_cols)
    ]
    has_activity = col("_filled") == col(period_col)
    return (
        deltas.withColumns(
            {
                "_until": fill_until,
                **{name: F.sum(name).over(cumulative_window) for name in balance_cols},
            }
        )
        .withColumn(
            "_filled",
            explode(sequence(period_col, "_until", F.expr(f"INTERVAL 1 {step}"))),
        )
        .select(
            key_col,
            col("_filled").alias(period_col),
            *balance_cols,
            *[
                when(has_activity, col(name)).otherwise(0).alias(name)
                for name in flow_cols
            ],
        )
    )


def stock_card(log: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the audit trail: one row per item and timestamp, with the resulting balances."""
    card = StockCard(log, moves, (SKU,))
    return card.entries.select(
        col(ITEM_KEY).alias("inventory_id"),
        "time",
        SKU,
        "is_count",
        _as_units("unit_change"),
        _as_units("unit_balance", card.balance.units),
        _as_grams("gross_balance", card.balance.gross),
        _as_grams("net_balance", card.balance.net),
    )


def overdraft_episodes(log: DataFrame, moves: DataFrame) -> DataFrame:
    """Summarize each run of consecutive entries with negative units or gross weight, and the entry that ended it."""
    card = StockCard(log, moves)
    is_overdrawn = card.balance.is_overdrawn
    was_overdrawn = card.previous.is_overdrawn
    episode_entries = card.entries.filter(is_overdrawn | was_overdrawn)
    ended_by_count = F.max(when(~is_overdrawn, col("is_count")))
    return (
        card.slicing.scan(
            episode_entries,
            {"start_time": RunningLast(when(~was_overdrawn, col("time")))},
        )
        .groupBy(col(ITEM_KEY).alias("inventory_id"), "start_time")
        .agg(
            F.max(when(~is_overdrawn, col("time"))).alias("end_time"),
            count_if(is_overdrawn).alias("entries"),
            _as_units("lowest_units", F.min(when(is_overdrawn, card.balance.units))),
            _as_grams("lowest_gross", F.min(when(is_overdrawn, card.balance.gross))),
            when(ended_by_count, "count")
            .when(~ended_by_count, "movement")
            .alias("ended_by"),
        )
    )


def recount_variance(log: DataFrame, moves: DataFrame) -> DataFrame:
    """Compare each recount with its book balance (previous count plus movements since). Losses are negative."""
    card = StockCard(*filter_recounted_items(log, moves))
    return card.recounts().select(
        col(ITEM_KEY).alias("inventory_id"),
        "time",
        col("previous_count_time").alias("previous_time"),
        "move_count",
        _as_units("book_units"),
        _as_grams("book_gross"),
        _as_units("unit_variance", card.balance.units - col("book_units")),
        _as_grams("gross_variance", card.balance.gross - col("book_gross")),
    )


def monthly_stock_rollforward(
    log: DataFrame, moves: DataFrame, before: date
) -> DataFrame:
    """Compute opening stock, inflows, outflows and closing stock per SKU and month, up to ``before`` (exclusive).

    ``units_counted`` is the change due to new items and recounts. Unknown balances are treated as 0.
    """
    deltas = (
        StockCard(log, moves, (SKU,), before)
        .postings(
            lambda balance: {"unit_growth": balance.units, "net_growth": balance.net}
        )
        .filter(isnotnull(SKU))
        .groupBy(SKU, month_of("time").alias("month_start"))
        .agg(
            sum_inflow("unit_change").alias("units_in"),
            sum_outflow("unit_change").alias("units_out"),
            F.sum("unit_growth").alias("unit_growth"),
            F.sum("net_growth").alias("net_growth"),
        )
        .selectExpr("*", "unit_growth AS closing_units", "net_growth AS closing_net")
    )
    end_date = before - timedelta(days=1)
    return carry_forward(
        deltas, SKU, "month_start", "month", end_date, ["closing_units", "closing_net"]
    ).select(
        SKU,
        "month_start",
        _as_units("opening_units", col("closing_units") - col("unit_growth")),
        _as_units("units_in"),
        _as_units("units_out"),
        _as_units(
            "units_counted", col("unit_growth") - col("units_in") + col("units_out")
        ),
        _as_units("closing_units"),
        _as_grams("opening_net", col("closing_net") - col("net_growth")),
        _as_grams("closing_net"),
    )


def physical_flows(
    log: DataFrame,
    moves: DataFrame,
    before: date,
    to_period: Callable[[str], Column] = month_of,
) -> DataFrame:
    """Sum the units and net grams produced, received, withdrawn and adjusted per SKU, ``site`` and ``period``.

    Movements without a weight use the unit weight from their item's count. The site is derived from the status of
    the count in effect. A closed item's remaining balance is written off as an adjustment on its last entry.

    The ``closing`` columns and ``overdrawn_items`` hold per-period deltas, which ``carry_forward`` accumulates.
    """

    def build_balance_measures(balance: Balance) -> dict[str, Column]:
        item_flags = {
            "closing_items": balance.is_stocked.cast("int"),
            "overdrawn_items": balance.is_overdrawn.cast("int"),
        }
        available = {"closing_available": clamp_non_negative(balance.units)}
        return {
            "closing_units": balance.units,
            "closing_net": balance.net,
            **item_flags,
            **available,
        }

    card = StockCard(log, moves, (SKU, "status"), before)
    balance_cols = list(build_balance_measures(card.balance))
    is_new = col("is_new")
    is_count = col("is_count")
    status = fold("status")
    agg_exprs = {name: total(name) for name in balance_cols}
    for measure in ("units", "net"):
        delta = col(f"closing_{measure}")
        agg_exprs[f"produced_{measure}"] = total(delta, is_new)
        agg_exprs[f"received_{measure}"] = total(delta, ~is_count & (delta > 0))
        agg_exprs[f"withdrawn_{measure}"] = total(-delta, ~is_count & (delta < 0))
        agg_exprs[f"adjusted_{measure}"] = total(delta, is_count & ~is_new)
    item_totals = (
        card.postings(build_balance_measures, physical=True)
        .groupBy(
            ITEM_KEY, SKU, normalize_column("status"), to_period("time").alias("period")
        )
        .agg(
            F.max(when(~col("is_release"), col("time"))).alias("time"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
    )

    # Each item has one row per period and label combination here, so the number of periods bounds its partition.
    item_window = Window.partitionBy(ITEM_KEY)
    is_closing_row = (status == CLOSED) & (
        col("time") == F.max("time").over(item_window)
    )
    write_offs = {
        name: when(is_closing_row, F.sum(name).over(item_window)).otherwise(0)
        for name in balance_cols
    }
    write_offs |= {
        f"adjusted_{measure}": write_offs[f"closing_{measure}"]
        for measure in ("units", "net")
    }
    site = (
        when(status.isin(ACTIVE, CLOSED), ON_SITE)
        .when(status == HELD_OUTSIDE, OFF_SITE)
        .otherwise(UNKNOWN_SITE)
    )

    def sum_measure(name: str) -> Column:
        if name.endswith("_items"):
            return F.sum(name).alias(name)
        return (_as_grams if name.endswith("_net") else _as_units)(name, F.sum(name))

    adjusted_totals = item_totals.withColumns(
        {name: col(name) - amount for name, amount in write_offs.items()}
    )
    return adjusted_totals.groupBy(SKU, site.alias("site"), "period").agg(
        *map(sum_measure, agg_exprs)
    )


def daily_location_balance(log: DataFrame, moves: DataFrame, before: date) -> DataFrame:
    """Compute each location's end-of-day balances, up to ``before`` (exclusive)."""
    balance_cols = ["item_count", "quantity_unit", "net_weight"]
    deltas = (
        StockCard(log, moves, ("location",), before)
        .postings(
            lambda balance: dict(
                zip(
                    balance_cols,
                    (balance.is_stocked.cast("int"), balance.units, balance.net),
                )
            )
        )
        .groupBy(normalize_column("location"), day_of("time").alias("balance_date"))
        .agg(*[F.sum(name).alias(name) for name in balance_cols])
    )
    end_date = before - timedelta(days=1)
    return carry_forward(
        deltas, "location", "balance_date", "day", end_date, balance_cols
    ).select(
        "location",
        "balance_date",
        "item_count",
        _as_units("quantity_unit"),
        _as_grams("net_weight"),
    )
