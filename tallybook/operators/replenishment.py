"""Usage-based inventory reports: turnover, stockouts, expiry risk and supply reorders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    datediff,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tallybook.functions.dates import (
    day_of,
    days_until,
    start_of_day,
    months_until,
    pack_date,
)
from tallybook.functions.quantities import (
    clamp_non_negative,
    grams,
    null_to_zero,
    rounded_ratio,
    total,
    units,
)
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.history import ON_SITE, physical_flows
from tallybook.operators.ledger import (
    ITEM_KEY,
    STOCK,
    SUPPLY,
    UNIT_DELTA,
    Ledger,
    item_join_key,
)
from tallybook.operators.position import in_vault
from tallybook.operators.tiers import (
    LABELLED,
    SKU,
    filter_by_tier,
    with_inventory_class,
)
from tallybook.scale.joins import lookup
from tallybook.scale.running import RunningSum, running
from tallybook.session import materialize

TURNOVER_MONTHS = 12
# A SKU gets the first class whose threshold exceeds the cumulative withdrawal share of higher-ranked SKUs.
ABC_PERCENT = {"A": 80, "B": 95}

# Lookback window for usage rates, in days before the report date.
USAGE_WINDOW_DAYS = 91
SHELF_LIFE_DAYS = 365
LEAD_DAYS = 14
# Days of usage that each purchase should cover.
PURCHASE_DAYS = 31
# Safety stock in standard deviations of usage (the z-score for a 95% cycle service level).
SAFETY_FACTOR = 1.645


def compute_stock_turnover(
    log: DataFrame, movements: DataFrame, product_map: DataFrame, before: date
) -> DataFrame:
    """Compute on-site stock turnover per SKU for the twelve calendar months ending at ``before``.

    ``turns`` is the net weight withdrawn divided by the mean month-end balance. Within each inventory class, the
    SKUs that account for most withdrawals get ``abc_class`` A and should be counted most often.
    Weights are imputed for unit-only withdrawals, and closed items are written off; see ``physical_flows``.
    """
    months_ago = months_until(before - timedelta(days=1), "period")
    # A stock change contributes to the balance of its own month and of every later month.
    balance_sum = F.sum(
        col("closing_net") * least(months_ago + 1, lit(TURNOVER_MONTHS))
    )
    sku_totals = (
        physical_flows(log, movements, before)
        .filter(isnotnull(SKU) & (col("site") == ON_SITE))
        .groupBy(SKU)
        .agg(
            grams(total("withdrawn_net", months_ago < TURNOVER_MONTHS)).alias(
                "withdrawn_net"
            ),
            grams(
                rounded_ratio(grams(balance_sum), lit(TURNOVER_MONTHS), decimals=2)
            ).alias("average_net"),
            grams(F.sum("closing_net")).alias("closing_net"),
        )
    )
    skus = materialize(
        with_inventory_class(sku_totals, product_map).withColumn(
            "descending", -col("withdrawn_net")
        )
    )
    class_totals = skus.groupBy("inventory_class").agg(
        F.sum("withdrawn_net").alias("of_class")
    )
    ranked = running(
        skus,
        "inventory_class",
        ["descending", SKU],
        {"so_far": RunningSum("withdrawn_net")},
    )

    withdrawn = col("withdrawn_net")
    average = col("average_net")
    scaled_preceding_total = 100 * (col("so_far") - withdrawn)
    abc_cases = [
        when(scaled_preceding_total < percent * col("of_class"), name)
        for name, percent in ABC_PERCENT.items()
    ]
    return lookup(ranked, class_totals, "inventory_class").select(
        "inventory_class",
        *sku_totals.columns,
        when(average > 0, withdrawn.cast("double") / average).alias("turns"),
        coalesce(*abc_cases, lit("C")).alias("abc_class"),
    )


def find_stockout_periods(
    log: DataFrame, movements: DataFrame, product_map: DataFrame, before: date
) -> DataFrame:
    """Find runs of consecutive days, up to ``before``, when no item of a labelled SKU had units at end of day.

    Only on-site stock is included: active items, and closed items until their last entry. Items that are off site
    or have no known status are excluded. ``restocked_on`` is null while the SKU is still out of stock.
    """
    daily_changes = (
        physical_flows(log, movements, before, day_of)
        .groupBy(SKU, col("period").alias("day"))
        .agg(total("closing_available", col("site") == ON_SITE).alias("growth"))
    )
    # Each SKU has at most one row per day here, so the window partitions stay small.
    ordered_window = Window.partitionBy(SKU).orderBy("day")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        filter_by_tier(daily_changes, product_map, LABELLED)
        .withColumn("is_out", F.sum("growth").over(cumulative_window) == 0)
        .withColumn("was_out", lag("is_out", default=False).over(ordered_window))
        .filter("is_out != was_out")
        .withColumn("restocked_on", lead("day").over(ordered_window))
        .filter("is_out")
        .select(
            col(SKU).alias("cansku_labelled"),
            col("day").alias("out_from"),
            "restocked_on",
            datediff(coalesce("restocked_on", lit(before)), "day").alias("days_out"),
        )
    )


def _compute_daily_usage(
    log: DataFrame, movements: DataFrame, ledger: Ledger, sku: Column, report_date: date
) -> DataFrame:
    """Sum units ``used`` per ``sku`` for each recent day with withdrawals, using the SKU of each item's latest count."""
    time = col("time")
    in_usage_window = (
        time >= start_of_day(report_date - timedelta(days=USAGE_WINDOW_DAYS))
    ) & (time < start_of_day(report_date))
    daily_withdrawals = (
        movements.filter(in_usage_window & (col(UNIT_DELTA) < 0))
        .groupBy(item_join_key(ledger.move_id), day_of("time").alias("day"))
        .agg(F.sum(UNIT_DELTA).alias("change"))
    )
    latest_skus = log.groupBy(item_join_key(ledger.log_id)).agg(
        F.max(struct(time, sku.alias("sku")))["sku"].alias("sku")
    )
    return (
        lookup(daily_withdrawals, latest_skus.dropna(), ITEM_KEY, how="inner")
        .groupBy("sku", "day")
        .agg(units(-F.sum("change")).alias("used"))
    )


def compute_expiry_risk(
    log: DataFrame,
    movements: DataFrame,
    position: DataFrame,
    product_map: DataFrame,
    report_date: date,
    shelf_life_days: int = SHELF_LIFE_DAYS,
) -> DataFrame:
    """Estimate the in-vault units that will expire unsold, per labelled SKU and pack date.

    Stock is assumed to sell in FIFO order at its SKU's recent rate. Expired units are removed, so newer stock
    sells sooner. Pack dates with no expiring units are omitted. Units without a parseable pack date are grouped
    into one row per SKU, with null for the date, days left and expiring units.
    """
    usage_by_sku = _compute_daily_usage(
        log, movements, STOCK, col(SKU), report_date
    ).groupBy(col("sku").alias(SKU))
    stock_by_pack_date = (
        position.filter(in_vault())
        .groupBy(SKU, pack_date(col("pack_on_date")).alias("pack_date"))
        .agg(units(F.sum("unit_rt")).alias("quantity_unit"))
        .filter(col("quantity_unit") > 0)
        .withColumn(
            "days_left", shelf_life_days - days_until(report_date, col("pack_date"))
        )
    )
    # Each SKU has at most one row per pack date here, so the window partitions stay small.
    fifo_window = Window.partitionBy(SKU).orderBy(asc_nulls_last("pack_date"))
    cumulative_window = fifo_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = fifo_window.rowsBetween(Window.unboundedPreceding, -1)
    projected_sales = rounded_ratio(
        null_to_zero("used") * clamp_non_negative("days_left"),
        lit(USAGE_WINDOW_DAYS),
        decimals=1,
    )
    surplus = clamp_non_negative(
        units(F.sum("quantity_unit").over(cumulative_window)) - units(projected_sales)
    )
    # The cumulative expired quantity at each expiry date is the running maximum of the surplus.
    expiring_units = F.max("surplus").over(cumulative_window) - null_to_zero(
        F.max("surplus").over(preceding_window)
    )
    return (
        lookup(
            filter_by_tier(stock_by_pack_date, product_map, LABELLED),
            usage_by_sku.agg(units(F.sum("used")).alias("used")),
            SKU,
        )
        .withColumn("surplus", surplus)
        .select(
            col(SKU).alias("cansku_labelled"),
            "pack_date",
            "days_left",
            "quantity_unit",
            units(when(isnotnull("pack_date"), expiring_units)).alias("expiring_units"),
        )
        .filter("pack_date IS NULL OR expiring_units > 0")
    )


def build_supply_reorder_list(
    log: DataFrame,
    movements: DataFrame,
    position: DataFrame,
    report_date: date,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """List supply SKUs whose in-vault units are at or below their reorder point, with the quantity to order.

    The reorder point is the expected usage during the lead time, plus safety stock for daily usage
    variability. The order quantity raises stock to one month of usage above the reorder point.
    """
    daily_usage = col("used").cast("double")
    mean = F.sum("used").cast("double") / USAGE_WINDOW_DAYS
    # Days without withdrawals have no row and count as zero usage.
    variance = clamp_non_negative(
        F.sum(daily_usage * daily_usage) / USAGE_WINDOW_DAYS - mean * mean
    )
    reorder_points = (
        _compute_daily_usage(log, movements, SUPPLY, fold("ncsku"), report_date)
        .groupBy(col("sku").alias("ncsku"))
        .agg(
            mean.alias("daily_units"),
            ceil(mean * lead_days + SAFETY_FACTOR * sqrt(variance * lead_days)).alias(
                "reorder_point"
            ),
        )
    )
    on_hand = (
        position.filter(in_vault())
        .groupBy(normalize_column("ncsku"))
        .agg(F.sum("unit_rt").alias("on_hand_units"))
    )
    shortfall = col("reorder_point") - col("on_hand_units")
    return (
        reorder_points.join(on_hand, "ncsku", "left")
        .withColumn("on_hand_units", units(null_to_zero("on_hand_units")))
        .filter(shortfall >= 0)
        .withColumn("order_units", ceil(shortfall + col("daily_units") * PURCHASE_DAYS))
    )
