"""Data quality reports for records that the regular reports silently drop, duplicate or misinterpret."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from tallybook.functions.columns import prevent_inlining
from tallybook.functions.dates import day_of, month_of
from tallybook.functions.quantities import (
    grams,
    null_to_zero,
    rounded_ratio,
    total,
    units,
)
from tallybook.functions.text import fold, normalize_column, greatest_text
from tallybook.operators.ledger import (
    DELTAS,
    GROSS_DELTA,
    ITEM_KEY,
    STOCK,
    UNIT_DELTA,
    Ledger,
    item_join_key,
    salted_join_items,
    moves_after_opening,
    filter_recounted_items,
    with_item_key,
)
from tallybook.operators.orders import CUSTOMER_SKU_KEY, with_customer_sku_key
from tallybook.operators.position import (
    ACTIVE,
    DISCRETE,
    HELD_OUTSIDE,
    PACK_DATE_ERROR,
    STOCK_ERRORS,
    WEIGHED,
    is_open,
)
from tallybook.operators.tiers import SKU, unpivot_tier_skus, compute_tier_totals
from tallybook.scale.joins import lookup

# A gap of more than this many days between an item's entries starts a new session.
SESSION_GAP_DAYS = 180
# Movements dated up to this many days after the report date are not treated as future-dated.
ADVANCE_DAYS = 31


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Count the null, blank and space-padded values of each column in a single scan."""

    def build_profile_expr(column: str, dtype: str) -> str:
        is_blank, is_padded = "false", "false"
        if dtype == "string":
            is_blank = f"trim({column}) = ''"
            is_padded = f"trim({column}) NOT IN ('', {column})"
        return (
            f"struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,"
            f" count_if({is_blank}) AS blank_count, count_if({is_padded}) AS padded_count)"
        )

    profile_sql = ", ".join(
        build_profile_expr(column, dtype) for column, dtype in df.dtypes
    )
    return df.selectExpr(f"array({profile_sql}) AS profile").select(
        lit(table_name).alias("table_name"), inline("profile")
    )


def find_ignored_movements(
    movements: DataFrame, log: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Find movements excluded from every balance, with the reason. All others are in the movement totals."""
    opening_times = log.groupBy(item_join_key(ledger.log_id)).agg(
        F.min("time").alias("opened"), lit(True).alias("logged")
    )
    reason = (
        when(isnull(ITEM_KEY), "no_id")
        .when(isnull("time"), "no_time")
        .when(isnull("logged"), "unknown_id")
        .when(isnull("opened"), "undated_count")
        .when(col("time") == col("opened"), "at_count")
        .otherwise("before_count")
    )
    return (
        salted_join_items(with_item_key(movements, ledger.move_id), opening_times)
        .filter(~(col("time") > col("opened")).eqNullSafe(True))
        .select(
            lit(ledger.name).alias("ledger"),
            col(ledger.move_id).alias("inventory_id"),
            "time",
            *DELTAS,
            reason.alias("reason"),
        )
    )


def find_duplicate_movements(movements: DataFrame, ledger: Ledger = STOCK) -> DataFrame:
    """Find movements with the same item, time and deltas, and the amount the duplicates add to the balance."""
    duplicate_count = col("copies") - 1
    return (
        movements.filter(isnotnull(ledger.move_id) & isnotnull("time"))
        .groupBy(fold(ledger.move_id).alias("inventory_id"), "time", *DELTAS)
        .agg(count("*").alias("copies"))
        .filter(duplicate_count > 0)
        .select(
            lit(ledger.name).alias("ledger"),
            "*",
            units(col(UNIT_DELTA) * duplicate_count).alias("surplus_units"),
            grams(col(GROSS_DELTA) * duplicate_count).alias("surplus_gross"),
        )
    )


def find_misdated_movements(
    movements: DataFrame, log: DataFrame, report_date: date, ledger: Ledger = STOCK
) -> DataFrame:
    """Find movements that were probably entered with the wrong year, grouped by item and month.

    An item's entries are sessionized by inactivity gap. Its lifetime spans the sessions that have a stock count
    and the session with the most entries. A month is flagged if it is in another session, or well after the report
    date, and shifting it by ``year_shift`` years would put it within or shortly after that lifetime.
    """
    is_future = day_of("time") > lit(report_date + timedelta(days=ADVANCE_DAYS))
    monthly_activity = (
        movements.select(
            item_join_key(ledger.move_id), "time", lit(False).alias("is_count")
        )
        .union(log.select(item_join_key(ledger.log_id), "time", lit(True)))
        .dropna()
        .groupBy(
            ITEM_KEY, month_of("time").alias("month"), is_future.alias("is_future")
        )
        .agg(
            F.min(day_of("time")).alias("first_day"),
            F.max(day_of("time")).alias("last_day"),
            count("*").alias("move_count"),
            bool_or("is_count").alias("has_count"),
        )
    )
    # Each item has about one row per month here, so the window partitions stay small.
    item_window = Window.partitionBy(ITEM_KEY)
    ordered_window = item_window.orderBy("first_day")
    session_window = Window.partitionBy(ITEM_KEY, "is_future", "spell")
    first_day = col("first_day")
    last_day = col("last_day")
    is_new_session = (
        datediff(first_day, lag(last_day).over(ordered_window)) > SESSION_GAP_DAYS
    )
    session_priority = struct(
        ~col("is_future"),
        F.sum("move_count").over(session_window),
        "is_counted",
        -col("spell"),
    )
    is_trusted = col("is_counted") | (
        col("standing") == F.max("standing").over(item_window)
    )
    lifetime_start, lifetime_end = (
        agg_fn(when(col("is_trusted"), day)).over(item_window)
        for agg_fn, day in ((F.min, first_day), (F.max, last_day))
    )

    def match_year_shift(years: int) -> Column:
        return when(
            add_months(first_day, 12 * years).between(
                lifetime_start, lifetime_end + SESSION_GAP_DAYS
            ),
            years,
        )

    return (
        monthly_activity.withColumn("after_pause", is_new_session)
        .withColumn("spell", count_if("after_pause").over(ordered_window))
        .withColumn("is_counted", bool_or("has_count").over(session_window))
        .withColumn("standing", session_priority)
        .withColumn("is_trusted", is_trusted)
        .select(
            lit(ledger.name).alias("ledger"),
            col(ITEM_KEY).alias("inventory_id"),
            first_day,
            last_day,
            "move_count",
            when(
                ~col("is_trusted"), coalesce(match_year_shift(-1), match_year_shift(1))
            ).alias("year_shift"),
        )
        .filter(isnotnull("year_shift"))
    )


def find_incomplete_movements(movements: DataFrame, log: DataFrame) -> DataFrame:
    """Find stock movements missing a delta required by the calculation method of an earlier count.

    Discrete and weighed goods both require a unit delta; weighed goods also require a gross delta.
    """
    method = fold("calculation_method")
    time = col("time")
    required_since = (
        log.filter(method.isin(DISCRETE, WEIGHED))
        .groupBy(item_join_key())
        .agg(
            F.min(time).alias("units_from"),
            F.min(when(method == WEIGHED, time)).alias("gross_from"),
        )
    )
    flags = {
        "missing_unit": isnull(UNIT_DELTA)
        & (time > col("units_from")).eqNullSafe(True),
        "missing_gross": isnull(GROSS_DELTA)
        & (time > col("gross_from")).eqNullSafe(True),
    }
    null_delta_movements = with_item_key(
        movements.filter(isnull(UNIT_DELTA) | isnull(GROSS_DELTA))
    )
    return (
        salted_join_items(null_delta_movements, required_since, how="inner")
        .withColumns(flags)
        .filter(col("missing_unit") | col("missing_gross"))
        .select("inventory_id", "time", *DELTAS, *flags)
    )


def find_duplicate_log_ids(
    movements: DataFrame, log: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Find ids that appear on multiple log rows, and the resulting overcount in the movement totals."""
    duplicate_ids = (
        log.filter(isnotnull(ledger.log_id))
        .groupBy(item_join_key(ledger.log_id))
        .agg(
            count("*").alias("log_rows"),
            count_if(is_open()).alias("open_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .filter(col("log_rows") > 1)
    )
    recounts, recounted_item_movements = filter_recounted_items(log, movements, ledger)
    duplicate_count = col("earlier_counts") - 1
    overcounted = (
        moves_after_opening(recounted_item_movements, recounts, ledger)
        .filter(duplicate_count > 0)
        .groupBy(ITEM_KEY)
        .agg(
            count("*").alias("moves"),
            total(col(UNIT_DELTA) * duplicate_count).alias("units"),
            total(col(GROSS_DELTA) * duplicate_count).alias("gross"),
        )
    )
    return duplicate_ids.join(overcounted, ITEM_KEY, "left").select(
        lit(ledger.name).alias("ledger"),
        col(ITEM_KEY).alias("inventory_id"),
        *duplicate_ids.columns[1:],
        null_to_zero("moves").alias("overcounted_moves"),
        units(null_to_zero("units")).alias("overcounted_units"),
        grams(null_to_zero("gross")).alias("overcounted_gross"),
    )


def find_opening_weight_mismatches(log: DataFrame) -> DataFrame:
    """Find stock counts where net weight is not gross minus tare, or where any of the three is null."""
    difference = grams(col("gross_weight") - col("tare_weight") - col("quantity_gram"))
    return (
        log.select(
            "inventory_id", "time", "quantity_gram", "gross_weight", "tare_weight"
        )
        .withColumn("difference", difference)
        .filter(~col("difference").eqNullSafe(0))
        .withColumn(
            "problem",
            when(isnull("difference"), "missing_weight").otherwise("mismatch"),
        )
    )


def diagnose_stock_errors(live_position: DataFrame) -> DataFrame:
    """Return the most likely cause of each error in ``position.live_stock``, including off-site stock."""
    status = fold("status")
    method = fold("calculation_method")
    cause = (
        when(col("status_rt") == PACK_DATE_ERROR, "future_pack_date")
        .when(status.isNull() | ~status.isin(ACTIVE, HELD_OUTSIDE), "unknown_status")
        .when(method.isNull() | ~method.isin(DISCRETE, WEIGHED), "unknown_method")
        .when((status == HELD_OUTSIDE) & (method == WEIGHED), "weighed_outside")
        .when(isnull("number_of_unit") | isnull("quantity_gram"), "missing_count")
        .when(
            isnull("net_weight_rt") | (least("unit_rt", "net_weight_rt") < 0),
            "overdrawn",
        )
        .otherwise("empty_with_remainder")
    )
    return live_position.filter(col("status_rt").isin(*STOCK_ERRORS)).select(
        "inventory_id",
        "status_rt",
        "unit_rt",
        "gross_weight_rt",
        "net_weight_rt",
        cause.alias("cause"),
    )


def find_unit_only_weight_drift(live_position: DataFrame) -> DataFrame:
    """Find discrete items in ``position.live_stock`` whose net weight is inconsistent with their unit count."""
    implied_net = rounded_ratio(
        col("unit_rt") * col("quantity_gram"), col("number_of_unit"), decimals=2
    )
    return (
        live_position.filter(fold("calculation_method") == DISCRETE)
        .withColumn("implied_net", prevent_inlining(grams(implied_net)))
        .select("inventory_id", "status_rt", "unit_rt", "net_weight_rt", "implied_net")
        .withColumn("drift", grams(col("net_weight_rt") - col("implied_net")))
        .filter(col("drift") != 0)
    )


def find_unmapped_stock(position: DataFrame, product_map: DataFrame) -> DataFrame:
    """Aggregate stock for SKUs that are missing from the product map and therefore from every tier report."""
    stock_by_sku = position.groupBy(SKU).agg(
        greatest_text("product_description"),
        count("*").alias("item_rows"),
        units(F.sum("unit_rt")).alias("quantity_unit"),
        grams(F.sum("net_weight_rt")).alias("net_weight"),
    )
    return stock_by_sku.join(
        unpivot_tier_skus(product_map).select(SKU).distinct(), SKU, "anti"
    )


def compute_shared_sku_inflation(
    report: DataFrame, product_map: DataFrame
) -> DataFrame:
    """Compare the tier summary totals with actual stock for SKUs on multiple product map rows."""
    gtin_counts = (
        unpivot_tier_skus(product_map)
        .groupBy("tier", SKU)
        .agg(count_distinct(fold("gtin")).alias("gtin_count"))
    )
    return (
        compute_tier_totals(report, product_map)
        .filter(col("map_rows") > 1)
        .join(gtin_counts, ["tier", SKU])
        .selectExpr(
            "tier",
            SKU,
            "map_rows",
            "gtin_count",
            "quantity_unit AS reported_units",
            "net_weight AS reported_net",
            "actual_units",
            "actual_net",
        )
    )


def find_unmapped_lines(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find open order lines whose customer SKU is missing or not in the catalogue."""
    catalogue_skus = (
        with_customer_sku_key(catalogue).select(CUSTOMER_SKU_KEY).distinct()
    )
    return lookup(
        with_customer_sku_key(orders), catalogue_skus, CUSTOMER_SKU_KEY, how="anti"
    ).drop(CUSTOMER_SKU_KEY)


def summarize_unmapped_orders(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate open demand for customer SKUs that are missing from the catalogue and therefore from the plan."""
    return (
        find_unmapped_lines(orders, catalogue)
        .groupBy(normalize_column("customersku"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(fold("po_number")).alias("order_count"),
            units(F.sum("quantity_unit")).alias("quantity_unit"),
            F.min("po_shipdate").alias("earliest_shipdate"),
        )
    )


def find_order_case_mismatches(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find open order lines whose units, cases and case size are inconsistent with each other or the catalogue."""
    case_sizes = with_customer_sku_key(catalogue.filter(isnotnull("case_size")))
    skus_with_sizes = case_sizes.select(
        CUSTOMER_SKU_KEY, lit(True).alias("has_sizes")
    ).distinct()
    valid_sizes = case_sizes.select(
        CUSTOMER_SKU_KEY,
        col("case_size").alias("unitpercase"),
        lit(True).alias("listed"),
    )
    order_lines = lookup(
        with_customer_sku_key(orders), skus_with_sizes, CUSTOMER_SKU_KEY
    )
    order_lines = lookup(
        order_lines, valid_sizes.distinct(), CUSTOMER_SKU_KEY, "unitpercase"
    )

    has_total_mismatch = col("quantity_unit") != col("unitpercase") * col("cases")
    flags = {
        "missing_figure": has_total_mismatch.isNull(),
        "wrong_total": has_total_mismatch.eqNullSafe(True),
        "wrong_case_size": isnotnull("unitpercase")
        & isnotnull("has_sizes")
        & isnull("listed"),
    }
    return (
        order_lines.withColumns(flags)
        .filter(greatest(*flags))
        .select(
            "po_number", "customersku", "quantity_unit", "unitpercase", "cases", *flags
        )
    )
