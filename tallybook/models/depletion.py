"""Predict stockout risk for inventory items."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tallybook.functions.dates import days_until, start_of_day
from tallybook.functions.quantities import from_hundredths, to_hundredths, total, units
from tallybook.models.fitting import fit_logistic_regression
from tallybook.operators.ledger import (
    ITEM_KEY,
    UNIT_DELTA,
    item_join_key,
    salted_join_items,
)
from tallybook.session import materialize

HORIZON_DAYS = 31
# The prior assumes that risk equals demand pressure (the recent usage ratio) at each of these values.
PRIOR_PRESSURES = (0.1, 0.5, 0.9)
# Features range from 0 to about 1 and are quantized to this step size for training.
FEATURE_GRID = 0.05
LARGEST_MAGNITUDE = 8


def _build_item_snapshots(
    log: DataFrame, moves: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Build an array of snapshots per item, as of the start of each of ``snapshot_dates`` (in descending order).

    Each snapshot has the stock card's unit ``balance``, the cumulative units ``used`` and the ``last`` entry time.
    For a few fixed dates these are plain aggregations, which avoids sorting the ledger.
    """
    time, change = col("time"), col("change")
    date_filters = [time < start_of_day(day) for day in snapshot_dates]
    counts = log.filter(date_filters[0]).select(
        item_join_key(), time, to_hundredths("number_of_unit").alias("units")
    )
    latest_counts = counts.groupBy(ITEM_KEY).agg(
        F.min(time).alias("opened"),
        *[
            F.max(when(in_range, struct(time, "units"))).alias(f"count_{i}")
            for i, in_range in enumerate(date_filters)
        ],
    )
    changes = moves.filter(date_filters[0]).select(
        item_join_key(), time, to_hundredths(UNIT_DELTA).alias("change")
    )
    entries = changes.unionByName(counts.drop("units"), allowMissingColumns=True)

    def build_snapshot(index: int, in_range: Column) -> Column:
        count = col(f"count_{index}")
        return struct(
            (
                F.max(count["units"]) + total(change, in_range & (time > count["time"]))
            ).alias("balance"),
            total(-change, in_range & (change < 0)).alias("used"),
            F.max(when(in_range, time)).alias("last"),
        )

    return (
        salted_join_items(entries, latest_counts, how="inner")
        .filter(time >= col("opened"))
        .groupBy(ITEM_KEY, "opened")
        .agg(
            array(
                *[
                    build_snapshot(i, in_range)
                    for i, in_range in enumerate(date_filters)
                ]
            ).alias("standings")
        )
    )


def _build_examples(
    log: DataFrame, moves: DataFrame, cutoff: date, past_periods: int
) -> DataFrame:
    """Build features and a stockout label per in-stock item, as of the cutoff (period 0) and each earlier period."""
    snapshot_dates = [
        cutoff - timedelta(days=offset * HORIZON_DAYS)
        for offset in range(-1, past_periods + 2)
    ]
    period = col("period")
    at_end, at_start, at_previous_start = (
        col("standings")[period + offset] for offset in range(3)
    )

    def days_since(time: Column) -> Column:
        return days_until(cutoff, time.cast("date")) - period * HORIZON_DAYS

    return (
        _build_item_snapshots(log, moves, snapshot_dates)
        .withColumn("period", explode(lit(list(range(past_periods + 1)))))
        .filter(at_start["balance"] > 0)
        .select(
            ITEM_KEY,
            period,
            units(from_hundredths(at_start["balance"])).alias("units_at_cutoff"),
            (at_end["balance"] <= 0).eqNullSafe(True).alias("ran_out"),
            ((at_start["used"] - at_previous_start["used"]) / 100).alias("used_lately"),
            (at_start["used"] / 100).alias("used_ever"),
            days_since(at_start["last"]).alias("idle_days"),
            days_since(col("opened")).alias("age_days"),
        )
    )


def _share_used(used_units: Column) -> Column:
    return used_units / (used_units + col("units_at_cutoff"))


def depletion_risk(
    log: DataFrame, moves: DataFrame, cutoff: date, past_periods: int = 3
) -> DataFrame:
    """Predict the probability that each item in stock at the start of ``cutoff`` is out of stock 31 days later.

    Trains a logistic regression on earlier periods, using balance, usage, idle time and age as features.
    Records on or after the cutoff are used only to compute ``ran_out``.
    ``past_periods`` limits the training set: each item contributes at most one example per 31-day period.
    """
    examples = materialize(_build_examples(log, moves, cutoff, past_periods))
    # Scale up usage for items that have been observed for less than a full period.
    days_observed = least(col("age_days") + 2, lit(HORIZON_DAYS))
    demand_pressure = _share_used(col("used_lately") * HORIZON_DAYS / days_observed)
    log_features = [
        log1p(name) / LARGEST_MAGNITUDE
        for name in ("units_at_cutoff", "idle_days", "age_days")
    ]
    features = [demand_pressure, _share_used(col("used_ever")), *log_features]
    prior = {(prob, *[0.5] * (len(features) - 1)): prob for prob in PRIOR_PRESSURES}
    log_odds = fit_logistic_regression(
        examples.filter(col("period") > 0),
        features,
        col("ran_out"),
        FEATURE_GRID,
        prior,
    )
    risk = 1 / (1 + exp(-log_odds))
    return examples.filter(col("period") == 0).select(
        col(ITEM_KEY).alias("inventory_id"),
        "units_at_cutoff",
        "ran_out",
        risk.alias("risk"),
    )
