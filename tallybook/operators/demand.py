"""Compare demand from open orders and forecast thresholds with the stock in each tier."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from tallybook.functions.quantities import (
    clamp_non_negative,
    from_hundredths,
    grams,
    null_to_zero,
    rounded_ratio,
    total,
    units,
)
from tallybook.functions.text import (
    fold,
    normalize_column,
    greatest_text,
    product_barcode,
)
from tallybook.operators.orders import (
    CUSTOMER_SKU_KEY,
    order_summary,
    sku_products,
    with_customer_sku_key,
)
from tallybook.operators.position import IN_VAULT, in_vault
from tallybook.operators.tiers import (
    BULK,
    LABELLED,
    PACKAGED,
    SKU,
    TIERS,
    most_finished_tier,
    unpivot_tier_skus,
)
from tallybook.scale.joins import lookup
from tallybook.scale.running import RunningSum, running
from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.session import materialize
from tallybook.sources.tables import conform_to_schema


def product_skus(product_map: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Return distinct rows of lower-cased ``gtin``, ``tier`` and SKU for products that have a barcode."""
    tier_skus = unpivot_tier_skus(product_map, tiers).filter(isnotnull("gtin"))
    return tier_skus.select(normalize_column("gtin"), "tier", SKU).distinct()


def _join_on_gtin(
    plan: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the plan by barcode to a lookup table with one row per lower-cased ``gtin``."""
    return (
        plan.withColumn("gtin", fold("productgtin"))
        .join(lookup_df, "gtin", how)
        .drop("gtin")
    )


def stack_demand(summary: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union the order summary and the forecast, each populating its own quantity column."""
    order_demand = summary.selectExpr(
        "productgtin", "product_name", "quantity_unit AS po_qty_unit"
    )
    forecast_demand = forecast.select(
        col("product_gtin").alias("productgtin"),
        "product_name",
        units("qty").alias("threshold_qty_unit"),
    )
    return order_demand.unionByName(forecast_demand, allowMissingColumns=True)


def consolidate_demand(demand: DataFrame) -> DataFrame:
    """Aggregate demand by product name, grouping rows with and without a barcode separately.

    The barcode value is not part of the grouping key: two barcodes with one name merge, two names for one barcode
    do not, and all rows with a null name form one group. ``demand_by_gtin`` aggregates by barcode instead.
    """
    lacks_barcode = when(isnotnull("product_name"), isnull("productgtin"))
    return (
        demand.groupBy(
            fold("product_name").alias("name"), lacks_barcode.alias("lacks_barcode")
        )
        .agg(
            greatest_text("productgtin"),
            greatest_text("product_name"),
            units(F.sum("po_qty_unit")).alias("po_qty_unit"),
            units(F.sum("threshold_qty_unit")).alias("threshold_qty_unit"),
        )
        .drop("name", "lacks_barcode")
    )


def with_tier_stock(
    plan: DataFrame,
    product_map: DataFrame,
    totals: DataFrame,
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Add each tier's stock from ``tiers.compute_tier_totals`` to the plan. No row is added or removed.

    If a product has several SKUs in a tier, the highest SKU with stock is used; if none has stock, the value is null.
    Products that share a SKU each report its full total.
    """
    quantities = totals.select("tier", SKU, "quantity_unit", "net_weight")
    sku_stock = lookup(
        unpivot_tier_skus(product_map, tiers), quantities, "tier", SKU, how="inner"
    )
    column_specs = [(tier, "quantity_unit", f"inventory_{tier}_unit") for tier in tiers]
    if BULK in tiers:
        column_specs.append((BULK, "net_weight", "inventory_bulk_netweight"))
    agg_exprs = [
        units(max_by(measure, when(col("tier") == tier, col(SKU)))).alias(name)
        for tier, measure, name in column_specs
    ]
    return _join_on_gtin(
        plan, sku_stock.groupBy(normalize_column("gtin")).agg(*agg_exprs)
    )


def demand_vs_stock(
    summary: DataFrame, forecast: DataFrame, product_map: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each product's ordered and forecast units with its labelled, packaged and bulk stock.

    ``netweight_per_unit`` is left for planners to fill in; ``production_shortfall`` derives it.
    """
    plan = consolidate_demand(stack_demand(summary, forecast))
    return conform_to_schema(
        with_tier_stock(plan, product_map, totals), PUBLISHED_SCHEMAS["demand_vs_stock"]
    )


def _demand_per_barcode(
    orders: DataFrame,
    products: DataFrame,
    forecast: DataFrame,
    normalize_gtin: Callable[[str], Column],
) -> DataFrame:
    """Union ordered and forecast units. An order line counts once for each of its customer SKU's ``products``."""
    sku_totals = (
        with_customer_sku_key(orders)
        .groupBy(CUSTOMER_SKU_KEY)
        .agg(F.sum("quantity_unit").alias("po_qty_unit"))
    )
    order_demand = lookup(products, sku_totals, CUSTOMER_SKU_KEY, how="inner")
    thresholds = forecast.select(normalize_gtin("product_gtin"), "qty").toDF(
        "productgtin", "threshold_qty_unit"
    )
    return order_demand.unionByName(thresholds, allowMissingColumns=True)


def demand_by_gtin(
    orders: DataFrame, catalogue: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Aggregate demand by barcode and reconcile the ordered units against the name-based plan."""
    plan = consolidate_demand(stack_demand(order_summary(orders, catalogue), forecast))
    planned_demand = plan.selectExpr(
        "productgtin", "po_qty_unit AS planned_po_qty_unit"
    )
    measures = ("po_qty_unit", "threshold_qty_unit", "planned_po_qty_unit")
    products = (
        with_customer_sku_key(catalogue)
        .select(CUSTOMER_SKU_KEY, normalize_column("productgtin"))
        .distinct()
    )
    return (
        _demand_per_barcode(orders, products, forecast, fold)
        .unionByName(planned_demand, allowMissingColumns=True)
        .filter(isnotnull("productgtin"))
        .groupBy(normalize_column("productgtin"))
        .agg(*[units(total(name)).alias(name) for name in measures])
        .withColumn(
            "misplaced_units", units(col("planned_po_qty_unit") - col("po_qty_unit"))
        )
    )


def _allocate_pro_rata(sku_demand: DataFrame) -> DataFrame:
    """Add each row's ``share`` of its SKU's ``steps``, pro rata by ``demand``, or equally if total demand is zero.

    Shares are differences of a rounded running total, so they sum exactly to the SKU's stock.
    """
    sku_demand = materialize(sku_demand)
    sku_totals = sku_demand.groupBy(SKU).agg(
        F.sum("demand").alias("all_demand"), count("*").alias("all_claims")
    )
    running_totals = running(
        sku_demand,
        SKU,
        ["productgtin"],
        {"demand_so_far": RunningSum("demand"), "claims_so_far": RunningSum(lit(1))},
    )

    def compute_cumulative_share(demand_sql: str, count_sql: str) -> Column:
        numerator = f"if(all_demand > 0, {demand_sql}, {count_sql})"
        denominator = "if(all_demand > 0, all_demand, all_claims)"
        return expr(
            f"CAST(steps AS decimal(18)) * CAST({numerator} AS decimal(19)) DIV {denominator}"
        )

    share = compute_cumulative_share(
        "demand_so_far", "claims_so_far"
    ) - compute_cumulative_share("demand_so_far - demand", "claims_so_far - 1")
    return lookup(running_totals, sku_totals, SKU).withColumn("share", share)


def corrected_demand_plan(
    orders: DataFrame,
    catalogue: DataFrame,
    forecast: DataFrame,
    product_map: DataFrame,
    position: DataFrame,
) -> DataFrame:
    """Compare demand with stock, without the misattribution and double counting in ``demand_vs_stock``.

    Products are keyed by barcode, with leading zeros restored, and each order line is assigned to the greatest
    barcode its SKU maps to. A SKU's in-vault stock counts in the most finished tier that lists it, and is allocated
    pro rata by demand to the products that list it in that tier. Each column therefore sums to the true total for
    records with a barcode. ``short_units`` is the demand not covered by labelled and packaged stock.
    """
    product_demand = materialize(
        _demand_per_barcode(orders, sku_products(catalogue), forecast, product_barcode)
        .filter(isnotnull("productgtin"))
        .groupBy("productgtin")
        .agg(
            *[
                units(total(name)).alias(name)
                for name in ("po_qty_unit", "threshold_qty_unit")
            ]
        )
    )
    tier_skus = unpivot_tier_skus(product_map).select(
        product_barcode("gtin").alias("productgtin"), "tier", SKU
    )
    tier_skus = tier_skus.dropna().distinct()
    on_hand = (
        position.filter(in_vault())
        .groupBy(SKU)
        .sum("unit_rt", "net_weight_rt")
        .toDF(SKU, "units", "net")
    )
    # Allocate stock as integers at its recorded precision: tenths of a unit and hundredths of a gram.
    scaled_qty = (
        when(col("tier") == BULK, col("net") * 100)
        .otherwise(col("units") * 10)
        .cast("bigint")
    )
    sku_stock = (
        tier_skus.groupBy(SKU)
        .agg(most_finished_tier())
        .join(on_hand, SKU)
        .select(SKU, "tier", scaled_qty.alias("steps"))
    )
    demand = clamp_non_negative(expr("bigint((po_qty_unit + threshold_qty_unit) * 10)"))
    sku_demand = lookup(
        lookup(tier_skus, sku_stock, SKU, "tier", how="inner"),
        product_demand,
        "productgtin",
    )
    allocated_stock = (
        _allocate_pro_rata(sku_demand.withColumn("demand", demand))
        .groupBy("productgtin")
        .agg(
            units(from_hundredths(10 * total("share", col("tier") == LABELLED))).alias(
                "labelled_units"
            ),
            units(from_hundredths(10 * total("share", col("tier") == PACKAGED))).alias(
                "packaged_units"
            ),
            grams(from_hundredths(total("share", col("tier") == BULK))).alias(
                "bulk_net"
            ),
        )
    )
    shortfall = clamp_non_negative(
        expr("po_qty_unit + threshold_qty_unit - labelled_units - packaged_units")
    )
    return (
        product_demand.join(allocated_stock, "productgtin", "full")
        .fillna(0)
        .withColumn("short_units", units(shortfall))
    )


def unit_weights(log: DataFrame, product_map: DataFrame) -> DataFrame:
    """Compute each product's net grams per finished unit from all stock counts of its labelled SKUs."""
    sku_totals = (
        log.filter((col("quantity_gram") > 0) & (col("number_of_unit") > 0))
        .groupBy(SKU)
        .agg(
            F.sum("quantity_gram").alias("net"), F.sum("number_of_unit").alias("count")
        )
    )
    unit_weight = rounded_ratio(grams(F.sum("net")), units(F.sum("count")), decimals=1)
    return (
        lookup(product_skus(product_map, [LABELLED]), sku_totals, SKU, how="inner")
        .groupBy("gtin")
        .agg(units(unit_weight).alias("netweight_per_unit"))
    )


def production_shortfall(
    plan: DataFrame, log: DataFrame, product_map: DataFrame
) -> DataFrame:
    """Net the demand in ``demand_vs_stock`` against labelled, packaged and then bulk stock.

    Each tier's shortfall becomes demand on the tier upstream of it. Null and negative values are treated as 0.
    """
    demand = clamp_non_negative("po_qty_unit") + clamp_non_negative(
        "threshold_qty_unit"
    )
    to_label = clamp_non_negative(
        demand - clamp_non_negative("inventory_labelled_unit")
    )
    to_package = units(
        clamp_non_negative(to_label - clamp_non_negative("inventory_packaged_unit"))
    )
    bulk_shortfall = to_package * col("netweight_per_unit") - clamp_non_negative(
        "inventory_bulk_netweight"
    )
    to_source = when((to_package == 0) | (bulk_shortfall < 0), 0).otherwise(
        bulk_shortfall
    )
    return _join_on_gtin(
        plan.drop("netweight_per_unit"), unit_weights(log, product_map)
    ).select(
        "productgtin",
        "product_name",
        units(demand).alias("demand_unit"),
        units(to_label).alias("labelled_needed_unit"),
        to_package.alias("packaged_needed_unit"),
        "netweight_per_unit",
        units(to_source).alias("bulk_needed_gram"),
    )


def bulk_requirements(
    shortfall: DataFrame, position: DataFrame, product_map: DataFrame
) -> DataFrame:
    """Sum the raw material required per bulk SKU and compare it with in-vault stock.

    Each product uses the highest bulk SKU listed for it. Unlike in the bulk summary, stock counts once,
    and only if it is in the vault.
    """
    bulk_skus = (
        product_skus(product_map, [BULK]).groupBy("gtin").agg(F.max(SKU).alias(SKU))
    )
    requirements = (
        _join_on_gtin(
            shortfall.filter(col("packaged_needed_unit") > 0), bulk_skus, how="inner"
        )
        .groupBy(SKU)
        .agg(
            count("*").alias("product_count"),
            count_if(isnull("netweight_per_unit")).alias("unknown_weight_count"),
            grams(total(col("packaged_needed_unit") * col("netweight_per_unit"))).alias(
                "required_gram"
            ),
        )
    )
    on_hand = (
        position.filter(in_vault())
        .groupBy(SKU)
        .agg(F.sum("net_weight_rt").alias("available_gram"))
    )
    return (
        requirements.join(on_hand, SKU, "left")
        .withColumn("available_gram", grams(null_to_zero("available_gram")))
        .withColumn(
            "short_gram",
            grams(clamp_non_negative(col("required_gram") - col("available_gram"))),
        )
        .withColumnRenamed(SKU, "cansku_bulk")
    )


def low_stock_alerts(
    report: DataFrame, skus: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return forecast products whose in-vault units, summed over their ``product_skus``, are below threshold."""
    thresholds = (
        forecast.filter(isnotnull("product_gtin"))
        .groupBy(fold("product_gtin").alias("gtin"))
        .agg(units(F.sum("qty")).alias("threshold_qty_unit"))
    )
    on_hand = report.filter(col("product_status") == IN_VAULT)
    sku_stock = on_hand.groupBy(SKU).agg(F.sum("quantity_unit").alias("held"))
    product_stock = (
        lookup(skus, sku_stock, SKU)
        .groupBy("gtin")
        .agg(F.sum("held").alias("labelled_units"))
    )
    return (
        thresholds.join(product_stock, "gtin", "left")
        .withColumnRenamed("gtin", "productgtin")
        .withColumn("labelled_units", units(null_to_zero("labelled_units")))
        .withColumn(
            "deficit_units", units(col("threshold_qty_unit") - col("labelled_units"))
        )
        .filter(col("deficit_units") > 0)
    )
