"""Reports on packaging, ingredients and other supplies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from tallybook.functions.dates import start_of_day
from tallybook.functions.quantities import grams, rounded_ratio, total, units
from tallybook.functions.text import fold, normalize_column, greatest_text
from tallybook.operators.ledger import (
    ITEM_KEY,
    SUPPLY,
    UNIT_DELTA,
    item_join_key,
    salted_join_items,
    with_item_key,
)
from tallybook.operators.position import in_vault
from tallybook.scale.running import (
    RunningLast,
    HotKeyPartitioner,
    RunningSum,
    as_of_join,
)
from tallybook.scale.sorting import sort_evenly
from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.sources.tables import conform_to_schema

# Lookback window for the usage rate, in days before the report date.
USAGE_WINDOW_DAYS = 31


def sort_by_category(summary: DataFrame) -> DataFrame:
    """Sort SKUs by ascending category, ignoring case, with uncategorized ones first."""
    return sort_evenly(summary, fold("category").asc_nulls_first(), "ncsku")


def supply_totals(position: DataFrame) -> DataFrame:
    """Aggregate supplies by SKU across all statuses, taking the maximum of each descriptive column.

    ``number_of_unit`` is the current balance, whereas ``quantity_gram_or_unit`` sums the opening counts.
    The average is unweighted.
    """
    text_columns = (
        "ncsku",
        "location",
        "stage",
        "category",
        "product_description",
        "unit",
    )
    avg_net_qty = rounded_ratio(
        F.sum("net_qty_per_unit"), count("net_qty_per_unit"), decimals=6
    )
    totals = position.groupBy(fold("ncsku").alias("article")).agg(
        *map(greatest_text, text_columns),
        units(F.sum("unit_rt")).alias("number_of_unit"),
        avg_net_qty.alias("avg_netqty_per_unit"),
        grams(F.sum("quantity_gram_or_unit")).alias("quantity_gram_or_unit"),
    )
    return conform_to_schema(totals, PUBLISHED_SCHEMAS["supply_summary"])


def supply_summary(position: DataFrame) -> DataFrame:
    """Return supply totals per SKU, sorted by category."""
    return sort_by_category(supply_totals(position))


def compute_days_of_cover(
    log: DataFrame, moves: DataFrame, position: DataFrame, report_date: date
) -> DataFrame:
    """Estimate how many days each SKU's in-vault units will last at its recent usage rate.

    A withdrawal counts once for every SKU its item had been logged under before the withdrawal.
    """
    window_start = report_date - timedelta(days=USAGE_WINDOW_DAYS)
    is_in_window = (col("time") >= start_of_day(window_start)) & (
        col("time") < start_of_day(report_date)
    )
    withdrawals = with_item_key(
        moves.filter(is_in_window & (col(UNIT_DELTA) < 0)), SUPPLY.move_id
    )
    first_counts = log.groupBy(
        item_join_key(SUPPLY.log_id), normalize_column("ncsku")
    ).agg(F.min("time").alias("time"))
    usage = as_of_join(
        first_counts,
        withdrawals,
        ITEM_KEY,
        "time",
        {"used_units": RunningSum(F.abs(UNIT_DELTA))},
        later=True,
    )

    on_hand = position.filter(in_vault()).select(
        normalize_column("ncsku"), col("unit_rt").alias("on_hand_units")
    )
    days_of_cover = try_divide(
        (USAGE_WINDOW_DAYS * col("on_hand_units")).cast("double"),
        col("used_units").cast("double"),
    )
    return (
        log.select(normalize_column("ncsku"))
        .unionByName(on_hand, allowMissingColumns=True)
        .unionByName(usage.select("ncsku", "used_units"), allowMissingColumns=True)
        .filter(isnotnull("ncsku"))
        .groupBy("ncsku")
        .agg(
            *[
                units(total(name)).alias(name)
                for name in ("on_hand_units", "used_units")
            ]
        )
        .withColumn("days_of_cover", days_of_cover)
    )


def build_stage_history(log: DataFrame, moves: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each supply item's stage; ``valid_to`` is null for the current stage.

    Stages come from counts and from movements after the item's first count. If several stages share a
    timestamp, the last in alphabetical order is used.
    """
    count_events = log.select(
        item_join_key(SUPPLY.log_id), "time", normalize_column("stage")
    )
    move_events = moves.filter(col("stage_change") != "").select(
        item_join_key(SUPPLY.move_id), "time", fold("stage_change").alias("stage")
    )
    first_counts = count_events.groupBy(ITEM_KEY).agg(F.min("time").alias("opened"))
    events = (
        salted_join_items(move_events, first_counts, how="inner")
        .filter(col("time") > col("opened"))
        .drop("opened")
        .unionByName(count_events.filter(col("stage") != "").dropna())
        .groupBy(ITEM_KEY, "time")
        .agg(F.max("stage").alias("stage"))
    )
    partitioner = HotKeyPartitioner(ITEM_KEY, ["time"], move_events, count_events)
    transitions = partitioner.scan(
        events, {"previous": RunningLast("stage")}, exclusive=True
    ).filter(~col("stage").eqNullSafe(col("previous")))
    intervals = partitioner.scan(
        transitions, {"valid_to": RunningLast("time")}, exclusive=True, reverse=True
    )
    return intervals.selectExpr(
        f"{ITEM_KEY} AS {SUPPLY.move_id}", "time AS valid_from", "valid_to", "stage"
    )
