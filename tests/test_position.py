"""Tests for stock and supply positions, covering hand-calculated cases and ledger invariants."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, rand

from tallybook.books import InventoryReports
from tallybook.operators import position, snapshots, supplies
from tallybook.operators.ledger import DELTAS, SUPPLY, move_totals, timed_totals
from tests.helpers import TODAY, to_multiset, count, make_move, table

GROSS = {"calculation_method": "gross"}
OUTSIDE_STATUS = {"status": "OutsideLP"}
FULL_WITHDRAWAL = (-10, -35, -40)

# Case name -> (overrides for the default stock count, movements, expected (units, net, gross, status)).
STOCK_CASES = {
    "unmoved": ({}, [], (10, 35, 40, "in-vault")),
    "only later movements count": (
        {},
        [
            (-4, -14, -14),
            (-1, -1, -1, "2024-12-31"),
            (-1, -1, -1, "2025-01-01 08:00"),
            (-1, -1, -1, None),
        ],
        (6, 21, 26, "in-vault"),
    ),
    "future movements count": (
        {},
        [(-4, -14, -14, "2031-01-01")],
        (6, 21, 26, "in-vault"),
    ),
    "empty for 31 days": (
        {},
        [(*FULL_WITHDRAWAL, "2025-01-29")],
        (0, 0, 0, "outside-vault"),
    ),
    "empty for 32 days": ({}, [(*FULL_WITHDRAWAL, "2025-01-28 23:59")], None),
    "container left too": (GROSS, [(-10, None, -40)], (0, 0, 0, "outside-vault")),
    "weighed out in part": (GROSS, [(0, None, -12.5)], (10, 22.5, 27.5, "in-vault")),
    "weighed and overdrawn": (
        GROSS,
        [(0, None, -37)],
        (10, None, 3, "error_unit/weight"),
    ),
    "only the container is left": (
        GROSS,
        [(-10, None, -35)],
        (0, 0, 5, "error_unit/weight"),
    ),
    "recorded in units only": ({}, [(-10, None, None)], (0, 35, 40, "in-vault")),
    "held outside": (OUTSIDE_STATUS, [], (10, 35, 40, "outside-LP available")),
    "used up outside long ago": (
        OUTSIDE_STATUS,
        [(*FULL_WITHDRAWAL, "2025-01-05")],
        (0, 0, 0, "outside-LP depleted"),
    ),
    "overdrawn outside": (
        OUTSIDE_STATUS,
        [(-11, -38.5, -38.5)],
        (-1, -3.5, 1.5, "outside-LP error"),
    ),
    "weighed outside": (OUTSIDE_STATUS | GROSS, [], (10, 35, 40, "error_unit/weight")),
    "closed": ({"status": "CLOSED"}, [(-4, -14, -14)], None),
    "no status": ({"status": None}, [], (10, 35, 40, "error_unit/weight")),
    "padded status": ({"status": "Active "}, [], (10, 35, 40, "error_unit/weight")),
    "no method": (
        {"calculation_method": None},
        [],
        (10, None, 40, "error_unit/weight"),
    ),
    "packed tomorrow": ({"pack_on_date": "2025/3/2"}, [], (10, 35, 40, "error_POD")),
    "packed today": ({"pack_on_date": "2025-03-01"}, [], (10, 35, 40, "in-vault")),
    "units not counted": (
        {"number_of_unit": None},
        [(-4, -14, -14)],
        (None, 21, 26, "error_unit/weight"),
    ),
    "undated count": ({"time": None}, [(-4, -14, -14)], (10, 35, 40, "in-vault")),
}

SUPPLY_CASES = {
    "net is not clamped": (GROSS, (-10, None, -40), (0, -5, 0, "outside-vault")),
    "no method follows gross": (
        {"calculation_method": None},
        (-4, -1, -14),
        (6, 21, 26, "in-vault"),
    ),
    "held outside": (OUTSIDE_STATUS, (0, 0, 0), (10, 35, 40, "outside-LP")),
    "used up outside": (OUTSIDE_STATUS, FULL_WITHDRAWAL, (0, 0, 0, "error")),
    "idle supplies stay": (
        {},
        (*FULL_WITHDRAWAL, "2025-01-02"),
        (0, 0, 0, "outside-vault"),
    ),
}


def get_balances(row):
    return row.unit_rt, row.net_weight_rt, row.gross_weight_rt, row.status_rt


def make_supply_count(item, **overrides):
    row = count(item, **overrides)
    del row["tare_weight"]
    return {
        "nc_inventory_id": row.pop("inventory_id"),
        "quantity_gram_or_unit": row.pop("quantity_gram"),
        **row,
    }


def make_supply_move(item, *move_args, **overrides):
    row = make_move(item, *move_args)
    return {"ncinventory_id": row.pop("inventory_id"), **row, **overrides}


@pytest.fixture(scope="module")
def worked_position(spark):
    log = table(
        spark,
        "stock_log",
        *[count(case, **overrides) for case, (overrides, _, _) in STOCK_CASES.items()],
    )
    moves = [
        make_move(case.upper(), *move_args)
        for case, (_, case_moves, _) in STOCK_CASES.items()
        for move_args in case_moves
    ]
    return position.stock_position(
        log, table(spark, "stock_moves", *moves, make_move("unlogged", -1)), TODAY
    )


@pytest.fixture(scope="module")
def worked_balances(worked_position):
    return {row.inventory_id: get_balances(row) for row in worked_position.collect()}


@pytest.mark.parametrize("case", STOCK_CASES)
def test_stock_position_matches_expected_balances(worked_balances, case):
    assert worked_balances.get(case) == STOCK_CASES[case][2]


def test_error_report_excludes_off_site_stock(worked_position):
    error_ids = {
        row.inventory_id for row in position.stock_errors(worked_position).collect()
    }
    assert error_ids == {
        case
        for case, (_, _, expected) in STOCK_CASES.items()
        if expected and expected[3][:5] == "error"
    }
    assert "overdrawn outside" not in error_ids


def test_supply_position_matches_expected_balances(spark):
    log = table(
        spark,
        "supply_log",
        *[
            make_supply_count(case, **overrides)
            for case, (overrides, _, _) in SUPPLY_CASES.items()
        ],
    )
    moves = table(
        spark,
        "supply_moves",
        *[
            make_supply_move(case, *move_args)
            for case, (_, move_args, _) in SUPPLY_CASES.items()
        ],
    )
    actual = {
        row.nc_inventory_id: get_balances(row)
        for row in position.supply_position(log, moves).collect()
    }
    assert actual == {case: expected for case, (_, _, expected) in SUPPLY_CASES.items()}


def test_supply_summary_reports_current_units_and_opening_quantity(spark):
    log = table(
        spark,
        "supply_log",
        make_supply_count("a", ncsku="JAR", net_qty_per_unit=0.01, location="bay 2"),
        make_supply_count("b", ncsku="jar", net_qty_per_unit=0.02, location="Bay 3"),
    )
    position_df = position.supply_position(
        log, table(spark, "supply_moves", make_supply_move("a", -4, -14, -14))
    )
    (row,) = supplies.supply_summary(position_df).collect()
    assert (row.ncsku, row.location, row.number_of_unit, row.quantity_gram_or_unit) == (
        "jar",
        "Bay 3",
        16,
        70,
    )
    assert str(row.avg_netqty_per_unit) == "0.02"


def test_supply_totals_use_max_stage_instead_of_latest(spark):
    moves = table(
        spark,
        "supply_moves",
        make_supply_move("a", stage_change="Released", time="2025-01-02"),
        make_supply_move("a", stage_change="quarantine", time="2025-01-03"),
    )
    (row,) = move_totals(
        moves, table(spark, "supply_log", make_supply_count("A")), SUPPLY
    ).collect()
    assert tuple(row) == (
        "a",
        None,
        None,
        None,
        datetime(2025, 1, 1, 8),
        datetime(2025, 1, 3),
        "Released",
    )


def test_earlier_closed_row_double_counts_movements_unless_latest_count_is_used(spark):
    log = table(
        spark, "stock_log", count("a"), count("a", "2024-12-01", status="Closed")
    )
    moves = table(spark, "stock_moves", make_move("a", -4, -14, -14))
    assert get_balances(position.stock_position(log, moves, TODAY).first()) == (
        2,
        7,
        12,
        "in-vault",
    )
    assert get_balances(
        snapshots.compute_latest_count_balances(log, moves, TODAY).first()
    ) == (6, 21, 26, "in-vault")


def test_as_of_position_includes_movements_through_end_of_day(spark):
    moves = table(
        spark,
        "stock_moves",
        make_move("a", -1, time="2025-01-15 23:59:59"),
        make_move("a", -2, time="2025-01-16"),
    )
    snapshot_df = snapshots.stock_position_as_of(
        table(spark, "stock_log", count("a")), moves, date(2025, 1, 15)
    )
    assert snapshot_df.first().unit_rt == 9


def test_totals_are_exact_beyond_input_decimal_precision(spark):
    moves = table(
        spark,
        "stock_moves",
        *[make_move("a", 999_999_999.9, 99_999_999.99, -0.07)] * 1001,
    )
    row = move_totals(moves, table(spark, "stock_log", *[count("a")] * 3)).first()
    assert list(map(str, row[1:4])) == [
        "3002999999699.70",
        "-210.21",
        "300299999969.97",
    ]


def test_totals_with_null_start_time_are_dropped(spark):
    totals_df = move_totals(
        table(spark, "stock_moves", make_move("a", -1)),
        table(spark, "stock_log", count("a")),
    )
    assert timed_totals(totals_df).count() == 1
    assert timed_totals(totals_df.withColumn("start_time", lit(None))).count() == 0


def test_extra_log_columns_pass_through(spark):
    log = table(spark, "stock_log", count("a")).withColumn("room", lit(7))
    assert (
        position.stock_position(log, table(spark, "stock_moves"), TODAY).first().room
        == 7
    )


def test_position_is_invariant_to_row_order_and_split_movements(spark, messy_inputs):
    log, moves = InventoryReports(spark, messy_inputs).stock_ledger
    tripled_df = moves.withColumns({delta: col(delta) * 3 for delta in DELTAS})
    offsetting_df = moves.withColumns({delta: col(delta) * -2 for delta in DELTAS})
    actual_df = position.stock_position(
        log.orderBy(rand(1)), tripled_df.union(offsetting_df).repartition(5), TODAY
    )
    assert to_multiset(actual_df) == to_multiset(
        position.stock_position(log, moves, TODAY)
    )
