"""Tests for stock turnover, stockouts, expiry risk and supply reorders, using hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

from tallybook.queries import replenishment
from tests.helpers import TODAY, to_multiset, count, make_move, write_inputs

LABELLED_SKU_MAPPINGS = [
    {"gtin": str(sku), "cansku_labelled": sku} for sku in (1, 2, 3, 3)
]


def test_turnover_is_withdrawals_divided_by_mean_balance(spark, tmp_path):
    log = [
        count(str(sku), "2023-06-01", internal_cansku=sku, quantity_gram=1000)
        for sku in (1, 2, 3, 9)
    ]
    moves = [
        make_move("1", net=-100, time="2024-02-29 23:59"),
        make_move("1", net=-840, time="2024-09-15"),
        make_move("2", net=-120, time="2025-02-28"),
        make_move("3", net=-40, time="2024-03-01"),
        make_move("3", net=-500, time="2025-03-01"),
    ]
    inputs = write_inputs(
        tmp_path, stock_log=log, stock_moves=moves, product_map=LABELLED_SKU_MAPPINGS
    )
    assert to_multiset(replenishment.stock_turnover(spark, inputs)) == to_multiset(
        [
            ("labelled", 1, 840, 480, 60, 1.75, "A"),
            ("labelled", 2, 120, 990, 880, 120 / 990, "B"),
            ("labelled", 3, 40, 960, 960, 40 / 960, "C"),
            ("unclassified", 9, 0, 1000, 1000, 0.0, "C"),
        ]
    )


def test_turnover_and_stockouts_include_unit_only_sales_and_exclude_off_site_stock(
    spark, tmp_path
):
    log = [
        count(item, "2024-01-01", internal_cansku=1, status=item)
        for item in ("Active", "OutsideLP")
    ]
    moves = [make_move("active", -10, time="2024-09-01")]
    inputs = write_inputs(
        tmp_path, stock_log=log, stock_moves=moves, product_map=LABELLED_SKU_MAPPINGS
    )
    assert replenishment.stock_turnover(spark, inputs).collect() == [
        ("labelled", 1, 35, 17.5, 0, 2.0, "A")
    ]
    assert replenishment.stockout_periods(spark, inputs).collect() == [
        (1, date(2024, 9, 1), None, 181)
    ]


def test_sku_is_out_of_stock_only_while_all_items_are_depleted(spark, tmp_path):
    log = [
        count("a", internal_cansku=1),
        count("b", internal_cansku=1),
        count("c", "2025-02-01", internal_cansku=1),
    ]
    moves = [
        make_move("a", -25, time="2025-01-05"),
        make_move("b", -10, time="2025-01-20"),
        make_move("c", -10, time="2025-02-10 09:00"),
        make_move("c", 4, time="2025-02-10 15:00"),
        make_move("c", -4, time="2025-02-27"),
    ]
    inputs = write_inputs(
        tmp_path, stock_log=log, stock_moves=moves, product_map=LABELLED_SKU_MAPPINGS
    )
    assert to_multiset(replenishment.stockout_periods(spark, inputs)) == to_multiset(
        [(1, date(2025, 1, 20), date(2025, 2, 1), 12), (1, date(2025, 2, 27), None, 2)]
    )


def test_expiry_risk_shifts_demand_from_expired_stock_to_newer_packs(spark, tmp_path):
    def make_pack_count(days_to_expiry: int, units: int) -> dict:
        pack_date = str(TODAY + timedelta(days=days_to_expiry - 365))
        return count(
            f"left {days_to_expiry}",
            internal_cansku=3,
            pack_on_date=pack_date,
            number_of_unit=units,
        )

    log = [
        make_pack_count(-3, 5),
        make_pack_count(10, 30),
        make_pack_count(40, 20),
        make_pack_count(50, 25),
        count("sold", internal_cansku=3, number_of_unit=91),
    ]
    log += [
        count("undated", internal_cansku=3, pack_on_date="NA"),
        make_pack_count(50, 25),
    ]
    inputs = write_inputs(
        tmp_path,
        stock_log=log,
        stock_moves=[make_move("sold", -91)],
        product_map=LABELLED_SKU_MAPPINGS,
    )
    risk_df = replenishment.expiry_risk(spark, inputs)
    actual_df = risk_df.select("days_left", "quantity_unit", "expiring_units")
    assert to_multiset(actual_df) == to_multiset(
        [(-3, 5, 5), (10, 30, 20), (50, 25, 5), (None, 10, None)]
    )


def test_usage_variability_increases_safety_stock(spark, tmp_path):
    def make_supply_count(name: str, units: int) -> dict:
        fields = {
            "number_of_unit": units,
            "quantity_gram_or_unit": 1,
            "status": "Active",
        }
        return {
            "nc_inventory_id": name,
            "ncsku": name.upper(),
            "time": "2024-01-01",
            **fields,
        }

    def make_withdrawal(name: str, units: int, days_ago: int) -> dict:
        return {
            "ncinventory_id": name,
            "time": str(TODAY - timedelta(days=days_ago)),
            "quantity_change_unit": -units,
        }

    log = [
        make_supply_count("steady", 101),
        make_supply_count("lumpy", 141),
        make_supply_count("plenty", 106),
        make_supply_count("unused", 0),
    ]
    moves = [
        make_withdrawal(name, 1, day)
        for name in ("steady", "plenty")
        for day in range(1, 92)
    ] + [make_withdrawal("lumpy", 91, 30)]
    reorder_df = replenishment.supply_reorder_list(
        spark, write_inputs(tmp_path, supply_log=log, supply_moves=moves)
    )
    assert to_multiset(reorder_df) == to_multiset(
        [("steady", 1.0, 14, 10, 35), ("lumpy", 1.0, 73, 50, 54)]
    )
