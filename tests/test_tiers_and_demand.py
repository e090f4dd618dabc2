"""Tests for tier and demand logic against hand-calculated results, and for report sort order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallybook.books import InventoryReports
from tallybook.operators import demand, orders, position, supplies, tiers
from tests.helpers import TODAY, to_multiset, count, line, table


def make_stock_report(spark, *counts):
    position_df = position.stock_position(
        table(spark, "stock_log", *counts), table(spark, "stock_moves"), TODAY
    )
    return position.stock_report(position_df)


def make_demand_plan(spark, report_df, product_map_df, *gtins):
    forecast_df = table(
        spark,
        "forecast",
        *[{"product_gtin": gtin, "product_name": gtin, "qty": 100} for gtin in gtins],
    )
    summary_df = orders.order_summary(
        orders.open_orders(table(spark, "shipments")), table(spark, "customer_skus")
    )
    return demand.demand_vs_stock(
        summary_df,
        forecast_df,
        product_map_df,
        tiers.compute_tier_totals(report_df, product_map_df),
    )


def test_only_bulk_summary_includes_stock_outside_vault(spark):
    report_df = make_stock_report(
        spark,
        count("a", internal_cansku=1),
        count("b", internal_cansku=1, status="OutsideLP"),
    )
    product_map_df = table(
        spark,
        "product_map",
        {"cansku_labelled": 1, "cansku_packaged": 1, "cansku_bulk": 1},
    )
    totals_df = tiers.compute_tier_totals(report_df, product_map_df).select(
        "tier", "quantity_unit", "net_weight"
    )
    assert to_multiset(totals_df) == to_multiset(
        [("labelled", 10, 35), ("packaged", 10, 35), ("bulk", 20, 70)]
    )


def test_shared_sku_appears_once_per_product_map_row(spark):
    report_df = make_stock_report(spark, count("a", internal_cansku=1))
    product_map_df = table(
        spark,
        "product_map",
        {"gtin": "01", "cansku_bulk": 1},
        {"gtin": "02", "cansku_bulk": 1},
    )
    assert tiers.tier_details(report_df, product_map_df, tiers.BULK, TODAY).count() == 2
    plan_df = make_demand_plan(spark, report_df, product_map_df, "01", "02", "03")
    actual_df = plan_df.select(
        "productgtin", "inventory_bulk_unit", "inventory_bulk_netweight"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("01", 20, 70), ("02", 20, 70), ("03", None, None)]
    )


def test_demand_plan_selects_highest_stocked_sku_and_rounds_bulk_weight(spark):
    report_df = make_stock_report(
        spark,
        count("a", internal_cansku=9, number_of_unit=3),
        count("b", internal_cansku=10, number_of_unit=9, quantity_gram=12.25),
    )
    mappings = [
        {"gtin": "01", "cansku_labelled": sku, "cansku_bulk": sku}
        for sku in (9, 10, 11)
    ]
    (row,) = make_demand_plan(
        spark, report_df, table(spark, "product_map", *mappings), "01"
    ).collect()
    assert (row.inventory_labelled_unit, row.inventory_bulk_netweight) == (
        9,
        Decimal("12.3"),
    )


def test_shortfall_cascades_through_tiers(spark):
    counts = [count(tier, internal_cansku=sku) for sku, tier in enumerate(tiers.TIERS)]
    skus = {f"cansku_{tier}": sku for sku, tier in enumerate(tiers.TIERS)}
    product_map_df = table(spark, "product_map", {"gtin": "01", **skus})
    plan_df = make_demand_plan(
        spark, make_stock_report(spark, *counts), product_map_df, "01"
    )
    (row,) = demand.production_shortfall(
        plan_df, table(spark, "stock_log", *counts), product_map_df
    ).collect()
    assert row[2:] == (100, 90, 80, 3.5, 80 * 3.5 - 35)


def test_order_summary_groups_lines_with_null_case_gtin_into_one_row(spark):
    lines_df = table(
        spark,
        "shipments",
        line("a", 5, product_name="mint"),
        line("b", 7, product_name="tea"),
    )
    customer_skus_df = table(
        spark, "customer_skus", {"customersku": "A"}, {"customersku": "B"}
    )
    (row,) = orders.order_summary(
        orders.open_orders(lines_df), customer_skus_df
    ).collect()
    assert (row.product_name, row.casegtin, row.quantity_unit) == ("tea", None, 12)


@pytest.mark.parametrize(
    ("forecast_gtin", "expected"),
    [
        ("02", [("02", "tea", 5, 8)]),
        (None, [("01", "tea", 5, None), (None, "Tea", None, 8)]),
    ],
)
def test_consolidate_demand_groups_by_name_and_gtin_presence(
    spark, forecast_gtin, expected
):
    lines_df = orders.open_orders(
        table(spark, "shipments", line("a", 5, product_name="tea"))
    )
    customer_skus_df = table(
        spark,
        "customer_skus",
        {"customersku": "a", "productgtin": "01", "casegtin": "11"},
    )
    forecast_df = table(
        spark,
        "forecast",
        {"product_gtin": forecast_gtin, "product_name": "Tea", "qty": 8},
    )
    demand_df = demand.stack_demand(
        orders.order_summary(lines_df, customer_skus_df), forecast_df
    )
    assert to_multiset(demand.consolidate_demand(demand_df)) == to_multiset(expected)


def test_order_lines_with_invalid_ship_dates_are_retained(spark):
    raw_dates = [
        "",
        "TBD",
        "2025/03/01",
        "2025-3-1",
        "2025-03-01\n",
        "2025-13-45",
        "2025-03-01",
    ]
    lines_df = table(
        spark,
        "shipments",
        *[line("a", 1, po_shipdate=raw_date) for raw_date in raw_dates],
    )
    assert [row.po_shipdate for row in orders.open_orders(lines_df).collect()] == [
        None
    ] * 6 + [date(2025, 3, 1)]
    assert [row.po_shipdate for row in orders.clean_ship_dates(lines_df).collect()] == [
        None
    ] * 5 + raw_dates[5:]


@pytest.mark.parametrize("tier", tiers.TIERS)
def test_tier_reports_are_sorted_numerically_by_sku(spark, tier):
    skus = [100, 9, 20, 3, 1000]
    report_df = make_stock_report(
        spark, *[count(str(sku), internal_cansku=sku) for sku in skus]
    )
    product_map_df = table(
        spark, "product_map", *[{f"cansku_{tier}": sku} for sku in skus]
    )
    for df in (
        tiers.tier_details(report_df, product_map_df, tier, TODAY),
        tiers.tier_summary(report_df, product_map_df, tier),
    ):
        assert [int(row[0]) for row in df.collect()] == sorted(skus)


def test_supply_summary_is_sorted_by_category_with_nulls_first(spark, sample_inputs):
    rows = supplies.supply_summary(
        InventoryReports(spark, sample_inputs).supply_position
    ).collect()
    sort_keys = [
        (row.category is not None, (row.category or "").lower()) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_order_details_are_sorted_descending_by_name_and_region_with_nulls_last(
    spark, messy_inputs
):
    rows = orders.order_details(
        InventoryReports(spark, messy_inputs).open_orders
    ).collect()
    sort_keys = [
        (
            ()
            if None in (row.product_name, row.cra)
            else ((row.product_name + row.cra).lower(),)
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_corrected_plan_normalizes_gtins_and_avoids_double_counting(spark):
    lines_df = orders.open_orders(
        table(spark, "shipments", line("c1", 30), line("C1", 12), line("unlisted", 99))
    )
    customer_skus_df = table(
        spark,
        "customer_skus",
        *[{"customersku": "c1", "productgtin": gtin} for gtin in ("0042", "42")],
    )
    forecast_df = table(
        spark,
        "forecast",
        {"product_gtin": "42 ", "qty": 8},
        {"product_gtin": "1.2E+13", "qty": 5},
    )
    mappings = [
        {"cansku_labelled": sku, "cansku_packaged": sku + 1, "cansku_bulk": 4}
        for sku in (1, 2)
    ]
    product_map_df = table(
        spark, "product_map", *[{"gtin": "00000042", **row} for row in mappings * 2]
    )
    counts = [count(str(sku), internal_cansku=sku) for sku in (1, 2, 3, 4)]
    log_df = table(
        spark,
        "stock_log",
        *counts,
        count("away", internal_cansku=4, status="OutsideLP"),
    )
    position_df = position.stock_position(log_df, table(spark, "stock_moves"), TODAY)
    assert to_multiset(
        demand.corrected_demand_plan(
            lines_df, customer_skus_df, forecast_df, product_map_df, position_df
        )
    ) == to_multiset(
        [("00000000000042", 42, 8, 20, 10, 35, 20), ("1.2e+13", 0, 5, 0, 0, 0, 5)]
    )


def test_corrected_plan_allocates_shared_stock_and_maps_each_line_to_one_product(spark):
    lines_df = orders.open_orders(
        table(spark, "shipments", line("one", 10), line("both", 20))
    )
    listings = [
        {"customersku": sku, "productgtin": gtin}
        for sku, gtin in (("one", "a"), ("both", "a"), ("both", "b"))
    ]
    mappings = [{"gtin": gtin, "cansku_bulk": 1} for gtin in "abc"]
    mappings += [{"gtin": gtin, "cansku_labelled": 2} for gtin in "cd"]
    log_df = table(
        spark,
        "stock_log",
        count("x", internal_cansku=1, quantity_gram=100),
        count("y", internal_cansku=2),
    )
    position_df = position.stock_position(log_df, table(spark, "stock_moves"), TODAY)
    master_data = (
        table(spark, "customer_skus", *listings),
        table(spark, "forecast"),
        table(spark, "product_map", *mappings),
    )
    plan_df = demand.corrected_demand_plan(lines_df, *master_data, position_df)
    assert to_multiset(
        plan_df.selectExpr(
            "productgtin", "po_qty_unit", "labelled_units", "double(bulk_net)"
        )
    ) == to_multiset(
        [("a", 10, 0, 33.33), ("b", 20, 0, 66.67), ("c", 0, 5, 0.0), ("d", 0, 5, 0.0)]
    )
