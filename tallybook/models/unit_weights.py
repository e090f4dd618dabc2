"""Estimating the net weight of movements that were recorded in units only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    percentile_approx,
    try_divide,
)

from tallybook.functions.dates import start_of_day
from tallybook.functions.text import fold
from tallybook.models.fitting import build_histogram, compute_quartiles
from tallybook.operators.ledger import (
    ITEM_KEY,
    NET_DELTA,
    UNIT_DELTA,
    item_join_key,
    get_latest_counts,
    salted_join_items,
    with_item_key,
)
from tallybook.operators.position import DISCRETE
from tallybook.operators.tiers import SKU
from tallybook.scale.joins import lookup

TOLERANCE = 0.002


def grams_per_unit(weight_col: str, units_col: str) -> Column:
    """Return the weight per unit, or null if the unit count is zero or null."""
    return try_divide(col(weight_col).cast("double"), col(units_col).cast("double"))


def _median_weight(observations: DataFrame, key: str, output_col: str) -> DataFrame:
    bins = build_histogram(observations, [key], "weight", TOLERANCE)
    return compute_quartiles(bins, [key], "weight").select(
        key, col("median").alias(output_col)
    )


def estimate_net_deltas(log: DataFrame, moves: DataFrame, holdout: date) -> DataFrame:
    """Estimate the net delta of each discrete-goods movement as its units times an estimated unit weight.

    The unit weight is the median over the item's counts and weighed movements, which is robust to outliers such as
    a misplaced decimal point. Items without observations fall back to the median of their SKU's counts, then to that
    of all discrete goods. Movements on or after ``holdout`` are excluded from training and are returned even if
    they have a ``recorded_net``, so that the estimates can be evaluated.
    """
    is_discrete = fold("calculation_method") == DISCRETE
    count_weights = log.filter(is_discrete).select(
        item_join_key(),
        SKU,
        grams_per_unit("quantity_gram", "number_of_unit").alias("weight"),
    )
    move_weights = moves.filter(col("time") < start_of_day(holdout)).select(
        item_join_key(), grams_per_unit(NET_DELTA, UNIT_DELTA).alias("weight")
    )
    global_median = (
        count_weights.filter("weight > 0")
        .agg(percentile_approx("weight", 0.5))
        .first()[0]
        or 0.0
    )
    latest_counts = get_latest_counts(log, "calculation_method", SKU).filter(
        is_discrete
    )
    items = latest_counts.select(item_join_key(), SKU, col("time").alias("count_time"))
    items = lookup(
        items,
        _median_weight(
            count_weights.drop(SKU).union(move_weights), ITEM_KEY, "of_item"
        ),
        ITEM_KEY,
    )
    items = lookup(items, _median_weight(count_weights, SKU, "of_sku"), SKU)
    weights = items.select(
        ITEM_KEY,
        "count_time",
        coalesce("of_item", "of_sku", lit(global_median)).alias("weight"),
    )

    needs_estimate = (col(UNIT_DELTA) != 0) & (
        isnull(NET_DELTA) | (col("time") >= start_of_day(holdout))
    )
    return (
        salted_join_items(
            with_item_key(moves.filter(needs_estimate)), weights, how="inner"
        )
        .filter(col("time") > col("count_time"))
        .select(
            "inventory_id",
            "time",
            UNIT_DELTA,
            col(NET_DELTA).alias("recorded_net"),
            (col(UNIT_DELTA) * col("weight")).alias("estimated_net"),
        )
    )
