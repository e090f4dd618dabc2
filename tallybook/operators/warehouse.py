"""Stock reports for warehouse managers: rollups, aging, idle stock and cycle count samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tallybook.functions.dates import day_of, days_until, pack_date
from tallybook.functions.quantities import grams, total, units
from tallybook.functions.text import normalize_column
from tallybook.operators.position import IDLE_DAYS, in_vault
from tallybook.operators.tiers import SKU, unpivot_tier_skus
from tallybook.scale.joins import lookup
from tallybook.scale.running import RunningSum, running
from tallybook.session import materialize


def build_stock_rollup(report: DataFrame) -> DataFrame:
    """Roll up stock by status, location and stage. ``detail`` is the number of dimensions a row is grouped by."""
    dimensions = ("product_status", "location", "stage")
    measures = ("item_rows", "quantity_unit", "net_weight")
    # Pre-aggregate at the finest grain so the rollup replicates only aggregated rows for each level.
    base_totals = report.groupBy(
        "product_status", normalize_column("location"), normalize_column("stage")
    ).agg(
        count("*").alias("item_rows"),
        *[F.sum(name).alias(name) for name in measures[1:]],
    )
    return (
        base_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail"),
            F.sum("item_rows").alias("item_rows"),
            units(F.sum("quantity_unit")).alias("quantity_unit"),
            grams(F.sum("net_weight")).alias("net_weight"),
        )
        .select("detail", *dimensions, *measures)
    )


def compute_stock_aging(
    position: DataFrame, product_map: DataFrame, report_date: date
) -> DataFrame:
    """Compute age statistics for in-vault stock by tier and SKU. Mean and median are weighted by net weight."""
    age, weight = col("age"), col("weight")
    dated_weight = when(age.isNotNull(), weight)
    # Pre-aggregate to one row per SKU and pack date, so the number of dates bounds each window partition.
    by_age = (
        position.filter(in_vault() & isnotnull(SKU))
        .groupBy(
            SKU, days_until(report_date, pack_date(col("pack_on_date"))).alias("age")
        )
        .agg(count("*").alias("rows"), grams(F.sum("net_weight_rt")).alias("weight"))
    )
    sku_window = Window.partitionBy(SKU)
    cumulative_window = sku_window.orderBy(age).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_sku = (
        by_age.withColumn(
            "past_half",
            2 * F.sum(dated_weight).over(cumulative_window)
            >= F.sum(dated_weight).over(sku_window),
        )
        .groupBy(SKU)
        .agg(
            F.sum("rows").alias("item_rows"),
            grams(F.sum(weight)).alias("net_weight"),
            grams(total(weight, age.isNull())).alias("undated_net"),
            F.max(age).alias("oldest_days"),
            try_divide(
                F.sum(age * weight).cast("double"), F.sum(dated_weight).cast("double")
            ).alias("mean_days"),
            F.min(when(col("past_half"), age)).alias("median_days"),
        )
    )
    tiers = unpivot_tier_skus(product_map).select("tier", SKU).distinct()
    return tiers.join(per_sku, SKU).select("tier", *per_sku.columns)


def rank_idle_stock(
    position: DataFrame, report_date: date, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` idle in-vault items per location by net weight. Ties share a rank."""
    idle_items = materialize(
        position.filter(in_vault())
        .select(
            normalize_column("location"),
            "inventory_id",
            SKU,
            col("unit_rt").alias("quantity_unit"),
            col("net_weight_rt").alias("net_weight"),
            days_until(report_date, day_of("real_time")).alias("idle_days"),
        )
        .filter(col("idle_days") > IDLE_DAYS)
    )
    # Rank distinct weights rather than items, so ties collapse to one row. Filtering on the row number
    # lets Spark drop lower-ranked weights before the window's shuffle.
    rank_window = Window.partitionBy("location").orderBy(desc("net_weight"))
    weight_ranks = (
        idle_items.groupBy("location", "net_weight")
        .agg(count("*").alias("ties"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("weight_rank", F.sum("ties").over(rank_window) - col("ties") + 1)
        .filter(col("weight_rank") <= top_n)
    )
    ranked_items = lookup(
        idle_items,
        weight_ranks,
        "location",
        "net_weight",
        how="inner",
        nulls_match=True,
    )
    return ranked_items.selectExpr(
        "location", "CAST(weight_rank AS int) AS weight_rank", *idle_items.columns[1:]
    )


def cycle_count_sample(
    position: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample in-vault items for a physical count, stratified by location.

    Selects one in ``sampling_interval`` items per location, rounded up. Items are ordered by a seeded hash,
    so the sample is deterministic for a given ``seed`` and varies between seeds.
    """
    candidates = materialize(
        position.filter(in_vault() & isnotnull("inventory_id"))
        .select(normalize_column("location"), normalize_column("inventory_id"))
        .distinct()
    )
    sample_sizes = (
        candidates.groupBy("location")
        .agg(count("*").alias("location_items"))
        .withColumn("sample_size", ceil(col("location_items") / sampling_interval))
    )
    hashed_items = candidates.withColumn(
        "ticket", xxhash64(lit(seed), "location", "inventory_id")
    )
    ranked_items = running(
        hashed_items,
        "location",
        ["ticket", "inventory_id"],
        {"draw": RunningSum(lit(1))},
    )
    return (
        lookup(ranked_items, sample_sizes, "location", how="inner", nulls_match=True)
        .filter(col("draw") <= col("sample_size"))
        .drop("ticket", "draw")
    )
