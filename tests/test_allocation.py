"""Tests for allocating stock to orders."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from tallybook.operators import allocation, orders, position
from tallybook.queries import planning, planning_sql
from tests.helpers import TODAY, to_multiset, count, line, run_sql, table


def make_allocation_inputs(spark, order_lines, stock_counts):
    """Build the allocation operators' arguments, mapping customer SKU ``"n"`` to labelled SKU n."""
    skus = {row["internal_cansku"] for row in stock_counts}
    return (
        orders.open_orders(table(spark, "shipments", *order_lines)),
        table(
            spark,
            "customer_skus",
            *[{"customersku": str(sku), "productgtin": f"g{sku}"} for sku in skus],
        ),
        table(
            spark,
            "product_map",
            *[{"gtin": f"g{sku}", "cansku_labelled": sku} for sku in skus],
        ),
        position.stock_position(
            table(spark, "stock_log", *stock_counts), table(spark, "stock_moves"), TODAY
        ),
    )


def test_allocates_oldest_items_to_earliest_orders(spark):
    order_lines = [
        line("1", 9, po_number="undated"),
        line("1", 12, po_number="second", po_shipdate="2025-03-09"),
        line("1", 4, po_number="first", po_shipdate="2025-03-02"),
    ]
    stock_counts = [
        count("a-new", internal_cansku=1),
        count("b-old", internal_cansku=1, pack_on_date="2024/1/5"),
    ]
    inputs = make_allocation_inputs(spark, order_lines, stock_counts)
    coverage_df = allocation.order_coverage(*inputs).select(
        "po_number", "covered_units", "short_units"
    )
    assert to_multiset(coverage_df) == to_multiset(
        [("first", 4, 0), ("second", 12, 0), ("undated", 4, 5)]
    )
    picks_df = allocation.fifo_pick_list(*inputs).select(
        "po_number", "inventory_id", "picked_units"
    )
    expected = [
        ("first", "b-old", 4),
        ("second", "b-old", 6),
        ("second", "a-new", 6),
        ("undated", "a-new", 4),
    ]
    assert to_multiset(picks_df) == to_multiset(expected)


def test_selection_reports_reason_for_each_held_order(spark):
    order_lines = [
        line("1", 9, po_number="large"),
        line("1", 5, po_number="small"),
        line("1", 5, po_number="small too"),
        line("1", 11, po_number="too large"),
        line("1", 1, po_number="unknown"),
        line("?", 1, po_number="unknown"),
        line("1", 1),
    ]
    selection_df = allocation.complete_order_selection(
        *make_allocation_inputs(spark, order_lines, [count("a", internal_cansku=1)])
    )
    assert {row.po_number: row.decision for row in selection_df.collect()} == {
        "large": allocation.OUTRANKED,
        "small": allocation.RELEASE,
        "small too": allocation.RELEASE,
        "too large": allocation.SHORT,
        "unknown": allocation.UNMAPPED,
        None: allocation.UNNUMBERED,
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_selection_is_within_one_order_of_optimal(spark, seed):
    rng = random.Random(seed)
    order_skus = (rng.sample(range(6), rng.randint(1, 3)) for _ in range(15))
    demands = [Counter({sku: rng.randint(1, 6) for sku in skus}) for skus in order_skus]
    supply = Counter(dict.fromkeys(range(6), 10))
    optimal_count = max(
        size
        for size in range(16)
        if any(
            sum(subset, Counter()) <= supply for subset in combinations(demands, size)
        )
    )

    order_lines = [
        line(str(sku), units, po_number=str(n))
        for n, demand in enumerate(demands)
        for sku, units in demand.items()
    ]
    stock_counts = [count(str(sku), internal_cansku=sku) for sku in supply]
    released_count = (
        allocation.complete_order_selection(
            *make_allocation_inputs(spark, order_lines, stock_counts)
        )
        .filter("released")
        .count()
    )
    assert optimal_count - 1 <= released_count <= optimal_count


def test_selection_is_feasible_and_maximal(setting):
    session, inputs = setting
    supply = Counter(
        {
            sku: units
            for sku, units in run_sql(planning_sql.SUPPLY, inputs)[1]
            if sku is not None
        }
    )
    demand_by_order = defaultdict(Counter)
    for sku, _, po_number, units in run_sql(planning_sql.DEMAND_LINES, inputs)[1]:
        demand_by_order[po_number][sku] += units

    selection = planning.complete_order_selection(session, inputs).collect()
    assert Counter(row.po_number for row in selection) == Counter(list(demand_by_order))
    allocated = sum(
        (demand_by_order[row.po_number] for row in selection if row.released), Counter()
    )
    assert allocated and allocated <= supply
    held_orders = [
        row.po_number
        for row in selection
        if not row.released and row.po_number is not None
    ]
    assert not any(
        allocated + demand_by_order[po_number] <= supply for po_number in held_orders
    )


def test_long_chain_of_competing_orders_converges_in_few_iterations(spark, monkeypatch):
    running_spy = Mock(wraps=allocation.running)
    monkeypatch.setattr(allocation, "running", running_spy)
    skus = range(301)
    order_lines = [
        line(str(sku + offset), 10, po_number=f"{sku:03}")
        for sku in skus[:-1]
        for offset in (0, 1)
    ]
    stock_counts = [count(str(sku), internal_cansku=sku) for sku in skus]
    assert (
        allocation.complete_order_selection(
            *make_allocation_inputs(spark, order_lines, stock_counts)
        )
        .filter("released")
        .count()
        > 120
    )
    assert running_spy.call_count < 8
