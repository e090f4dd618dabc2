"""Stock position snapshots: from the latest counts, at period close, or as of a past date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from tallybook.functions.dates import start_of_day
from tallybook.functions.quantities import grams, null_to_zero, units
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.ledger import (
    SUPPLY,
    OpeningCounts,
    combine_totals,
    get_latest_counts,
    totals_since_latest_count,
)
from tallybook.operators.position import (
    WEIGHED,
    live_stock,
    compute_live_supplies,
    stock_position,
)
from tallybook.session import materialize

_BALANCE_COLUMNS = (
    "unit_rt",
    "gross_weight_rt",
    "net_weight_rt",
    "real_time",
    "status_rt",
)


def compute_latest_stock(
    log: DataFrame, moves: DataFrame, report_date: date
) -> DataFrame:
    """Compute the stock position from each item's latest count, so recounts never double-count movements."""
    measures = ("number_of_unit", "quantity_gram", "gross_weight", "tare_weight")
    counts = get_latest_counts(
        log,
        *measures,
        "status",
        "calculation_method",
        "internal_cansku",
        "stage",
        "pack_on_date",
    )
    return live_stock(counts, totals_since_latest_count(moves, log), report_date)


def compute_latest_supplies(log: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute the supply position from each item's latest count. See ``compute_latest_stock``."""
    return compute_live_supplies(
        get_latest_counts(log, ledger=SUPPLY),
        totals_since_latest_count(moves, log, SUPPLY),
    )


def compute_latest_count_balances(
    log: DataFrame, moves: DataFrame, report_date: date
) -> DataFrame:
    """Return the balances from ``compute_latest_stock`` with the timestamp of each underlying count."""
    position = compute_latest_stock(log, moves, report_date)
    return position.selectExpr(
        "inventory_id", "time AS count_time", "internal_cansku", *_BALANCE_COLUMNS
    )


def compute_closing_counts(
    log: DataFrame, moves: DataFrame, next_period_start: date
) -> DataFrame:
    """Build a new stock log by applying movements before ``next_period_start`` to each item's latest count.

    Each closing count takes the timestamp of the last movement applied, so no movement is counted twice.
    Combined with the remaining movements, the new log gives the same ``compute_latest_count_balances``
    result as before. ``folded_moves`` is the number of movements applied.
    """
    totals = totals_since_latest_count(
        moves.filter(col("time") < start_of_day(next_period_start)), log
    )
    is_weighed = fold("calculation_method") == WEIGHED
    net_change = when(is_weighed, col("gross_weight_change")).otherwise(
        col("net_weight_sum")
    )
    closing_columns = {
        "time": coalesce("real_time", "time"),
        "number_of_unit": units(col("number_of_unit") + null_to_zero("unit_change")),
        "quantity_gram": grams(col("quantity_gram") + null_to_zero(net_change)),
        "gross_weight": grams(
            col("gross_weight") + null_to_zero("gross_weight_change")
        ),
        "folded_moves": null_to_zero("moves"),
    }
    counts = get_latest_counts(log)
    return (
        counts.join(totals, "inventory_id", "left")
        .withColumns(closing_columns)
        .select(*counts.columns, "folded_moves")
    )


def _is_on_or_before(as_of_date: date) -> Column:
    return col("time") < start_of_day(as_of_date + timedelta(days=1))


def stock_position_as_of(
    log: DataFrame, moves: DataFrame, as_of_date: date
) -> DataFrame:
    """The position as it stood at the end of ``day``. Later and undated counts and movements are ignored."""
    position = stock_position(
        log.filter(_is_on_or_before(as_of_date)),
        moves.filter(_is_on_or_before(as_of_date)),
        as_of_date,
    )
    return position.select(
        "inventory_id", "internal_cansku", "location", *_BALANCE_COLUMNS
    )


def _aggregate_by_id(position: DataFrame, output_column: str) -> DataFrame:
    summary = struct(
        F.max("status_rt").alias("status"),
        units(F.sum("unit_rt")).alias("units"),
        grams(F.sum("net_weight_rt")).alias("net"),
    )
    return (
        position.filter(isnotnull("inventory_id"))
        .groupBy(normalize_column("inventory_id"))
        .agg(summary.alias(output_column))
    )


def diff_stock_positions(
    log: DataFrame, moves: DataFrame, as_of_date: date, report_date: date
) -> DataFrame:
    """Return the IDs added, removed, or changed in units, net weight or status since the end of ``as_of_date``.

    Both positions share one pass over the movements, since later counts cannot affect an earlier movement.
    """
    totals = materialize(
        OpeningCounts(log).totals(
            moves, per=[_is_on_or_before(as_of_date).alias("was_known")]
        )
    )
    old_position = live_stock(
        log.filter(_is_on_or_before(as_of_date)), totals.filter("was_known"), as_of_date
    )
    new_position = live_stock(log, combine_totals(totals), report_date)
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    comparison_exprs = [
        f"{side}.{field} AS {side}_{field}"
        for field in ("status", "units", "net")
        for side in ("old", "new")
    ]
    return (
        _aggregate_by_id(old_position, "old")
        .join(_aggregate_by_id(new_position, "new"), "inventory_id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .withColumn("change_type", change_type)
        .selectExpr("inventory_id", "change_type", *comparison_exprs)
    )
