"""Tests for sketches and samples against exact results, and for predictions against held-out outcomes."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, when, year

from tallybook.books import InventoryReports
from tallybook.models import anomalies, depletion, forecasting, unit_weights
from tallybook.operators import activity, history, warehouse
from tallybook.queries.defaults import DEPLETION_START, FORECAST_START, YEAR_START
from tests.helpers import TODAY, to_multiset, count, line, make_move, table


@pytest.fixture(params=["sample_inputs", "messy_inputs"])
def any_books(request, spark):
    return InventoryReports(spark, request.getfixturevalue(request.param), TODAY)


@pytest.fixture
def books(spark, sample_inputs):
    return InventoryReports(spark, sample_inputs, TODAY)


def test_approx_active_items_are_within_five_percent(any_books):
    ids_by_period = defaultdict(list)
    for row in (
        any_books["stock_moves"].dropna(subset=["inventory_id", "time"]).collect()
    ):
        for period in (f"{row.time:%Y-%m}", f"{row.time:%Y}", "all"):
            ids_by_period[period].append(row.inventory_id.lower())
    result = activity.approx_active_items(any_books["stock_moves"]).collect()
    assert {row.period: row.move_count for row in result} == {
        period: len(item_ids) for period, item_ids in ids_by_period.items()
    }
    for row in result:
        assert row.active_items == pytest.approx(
            len(set(ids_by_period[row.period])), rel=0.05, abs=2
        )


def test_withdrawal_quantile_rank_error_is_within_half_a_percent(any_books):
    weights_by_month = defaultdict(list)
    for row in (
        any_books["stock_moves"]
        .filter("time IS NOT NULL AND quantity_change_gross_weight < 0")
        .collect()
    ):
        weights_by_month[row.time.date().replace(day=1)].append(
            -row.quantity_change_gross_weight
        )
    result = activity.approx_withdrawal_quantiles(
        any_books["stock_moves"].repartition(5)
    ).collect()
    assert len(result) == len(weights_by_month)
    for row in result:
        weights = sorted(weights_by_month[row.month_start])
        assert (row.withdrawals, row.largest) == (len(weights), weights[-1])
        for name, quantile in activity.QUANTILES.items():
            assert row[name] in weights
            assert (
                bisect_left(weights, row[name]) <= (quantile + 0.005) * len(weights) + 1
            )
            assert (
                bisect_right(weights, row[name])
                >= (quantile - 0.005) * len(weights) - 1
            )


@pytest.mark.parametrize(
    ("one_in", "tally_rows"), [(1000, activity.TALLY_ROWS), (50, 1)]
)
def test_finds_heavy_hitters_with_bounded_count_error(any_books, one_in, tally_rows):
    rows = any_books["stock_moves"].dropna(subset=["inventory_id", "time"]).collect()
    exact_counts = Counter(
        (row.time.date().replace(day=1), row.inventory_id.lower()) for row in rows
    )
    monthly_totals = Counter(row.time.date().replace(day=1) for row in rows)
    result = activity.approx_busiest_items(
        any_books["stock_moves"].repartition(7), one_in, tally_rows
    ).collect()
    assert {row[:2] for row in result} >= {
        key
        for key, move_count in exact_counts.items()
        if move_count * one_in >= monthly_totals[key[0]]
    }
    for month, item, month_moves, estimate in result:
        assert month_moves == monthly_totals[month]
        assert (
            exact_counts[month, item]
            >= month_moves / one_in / 2
            >= exact_counts[month, item] - estimate
            >= 0
        )


def test_cycle_count_uniformly_samples_five_percent_per_location(
    strained_spark, sample_inputs
):
    position_df = InventoryReports(strained_spark, sample_inputs, TODAY).stock_position
    candidates = defaultdict(set)
    for row in position_df.filter(
        "status_rt = 'in-vault' AND inventory_id IS NOT NULL"
    ).collect():
        candidates[row.location and row.location.lower()].add(row.inventory_id.lower())

    sample = warehouse.cycle_count_sample(position_df).collect()
    assert Counter(row.location for row in set(sample)) == {
        location: math.ceil(len(items) / 20) for location, items in candidates.items()
    }
    relative_ranks = [
        sorted(candidates[row.location]).index(row.inventory_id) / row.location_items
        for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(0.5, abs=0.1)
    assert to_multiset(
        warehouse.cycle_count_sample(position_df.repartition(3))
    ) == to_multiset(sample)
    assert to_multiset(
        warehouse.cycle_count_sample(position_df, seed=1)
    ) != to_multiset(sample)


def test_forecast_beats_previous_quarter_baseline_without_leakage(books):
    shipments_df = books["shipments"]
    catalogue_df = books["customer_skus"]
    result = forecasting.demand_forecast(
        shipments_df, catalogue_df, FORECAST_START
    ).collect()

    def compute_log_error(prediction_column: str) -> float:
        return math.dist(
            *[
                [math.log1p(row[column]) for row in result]
                for column in (prediction_column, "actual_units")
            ]
        )

    assert compute_log_error("predicted_units") < 0.9 * compute_log_error(
        "previous_units"
    )
    past_shipments_df = shipments_df.filter(col("po_shipdate") < str(FORECAST_START))
    past_only_result_df = forecasting.demand_forecast(
        past_shipments_df, catalogue_df, FORECAST_START
    )
    assert to_multiset(
        past_only_result_df.select("productgtin", "predicted_units")
    ) == to_multiset((row[0], row[3]) for row in result)


def test_forecast_falls_back_to_previous_quarter_without_history(spark):
    shipments_df = table(
        spark,
        "shipments",
        line("a", 5, po_shipdate="2024-11-30"),
        line("a", 7, po_shipdate="2025-02-28"),
    )
    catalogue_df = table(
        spark, "customer_skus", {"customersku": "A", "productgtin": "01"}
    )
    assert to_multiset(
        forecasting.demand_forecast(shipments_df, catalogue_df, FORECAST_START)
    ) == to_multiset([("01", 5, 7, 5.0)])
    with pytest.raises(ValueError, match="first of a month"):
        forecasting.demand_forecast(shipments_df, catalogue_df, date(2024, 12, 2))


def test_estimated_weights_match_held_out_values_without_leakage(books):
    log_df, moves_df = books.stock_ledger
    result_df = unit_weights.estimate_net_deltas(log_df, moves_df, YEAR_START)
    accuracy_df = result_df.selectExpr(
        "avg(int(abs(estimated_net - recorded_net) <= 0.05 * abs(recorded_net)))"
    )
    assert accuracy_df.first()[0] > 0.95

    net_change = col("quantity_change_net_weight")
    masked_moves_df = moves_df.withColumn(
        "quantity_change_net_weight", when(year("time") < YEAR_START.year, net_change)
    )
    masked_result_df = unit_weights.estimate_net_deltas(
        log_df, masked_moves_df, YEAR_START
    )
    assert to_multiset(masked_result_df.drop("recorded_net")) == to_multiset(
        result_df.drop("recorded_net")
    )


def test_missing_unit_weight_falls_back_to_sku_or_global_estimate(spark):
    missing_weight = {"quantity_gram": None}
    log_df = table(
        spark,
        "stock_log",
        *[count(item, internal_cansku=1) for item in "ab"],
        count("heavy", internal_cansku=2, quantity_gram=280),
        count("sibling", internal_cansku=2, **missing_weight),
        count("stranger", **missing_weight),
    )
    moves_df = table(
        spark,
        "stock_moves",
        *[make_move(item, -2) for item in ("heavy", "sibling", "stranger")],
        make_move("a", 0),
    )
    result_df = unit_weights.estimate_net_deltas(log_df, moves_df, YEAR_START).select(
        "inventory_id", "estimated_net"
    )
    assert dict(result_df.collect()) == {"heavy": -56, "sibling": -56, "stranger": -7}


def test_depletion_outcomes_match_stock_card(any_books):
    card_rows = sorted(
        history.stock_card(*any_books.stock_ledger).collect(), key=lambda row: row.time
    )
    cutoff_balances = {
        row.inventory_id: row.unit_balance
        for row in card_rows
        if row.time.date() < DEPLETION_START
    }
    final_balances = {
        row.inventory_id: row.unit_balance
        for row in card_rows
        if row.time.date() < TODAY
    }
    expected = [
        (item, units, final_balances[item] is not None and final_balances[item] <= 0)
        for item, units in cutoff_balances.items()
        if units is not None and units > 0
    ]
    result = depletion.depletion_risk(
        *any_books.stock_ledger, DEPLETION_START
    ).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    assert all(0 <= row.risk <= 1 for row in result)


def test_depletion_risk_has_high_held_out_auc_without_leakage(books):
    result = depletion.depletion_risk(*books.stock_ledger, DEPLETION_START).collect()
    depleted_risks, in_stock_risks = (
        [row.risk for row in result if row.ran_out == outcome]
        for outcome in (True, False)
    )
    assert sum(a > b for a in depleted_risks for b in in_stock_risks) > 0.9 * len(
        depleted_risks
    ) * len(in_stock_risks)

    log_df, moves_df = (
        df.filter(col("time").cast("date") < DEPLETION_START)
        for df in books.stock_ledger
    )
    past_only_result_df = depletion.depletion_risk(
        log_df.withColumn("status", lit("Closed")), moves_df, DEPLETION_START
    )
    assert to_multiset(
        past_only_result_df.select("inventory_id", "risk")
    ) == to_multiset((row.inventory_id, row.risk) for row in result)


def test_injected_data_entry_errors_rank_first(strained_spark):
    # Inject synthetic errors among movements that are typical for their product.
    rng = random.Random(0)
    timestamps = (datetime(2025, 1, 2) + timedelta(hours=hour) for hour in range(1000))
    sizes = [rng.randint(4, 12) for _ in range(200)]
    normal_moves = [
        make_move("jars", -size, -3.5 * size, -4 * size, next(timestamps))
        for size in sizes
    ]
    normal_moves += [
        make_move("sack", 0, None, -90 * size, next(timestamps)) for size in sizes
    ]
    normal_moves += [
        make_move("jars", -1, -3.5, -4),
        make_move("jars"),
        make_move("JARS", -5, time=None),
    ]
    injected_errors = {
        "net_weight_misfit": make_move("jars", -8, -280, -32),
        "gross_weight_misfit": make_move("jars", -8, -28, -3.2),
        "unit_count_misfit": make_move("jars", -0.8, -28, -32),
        "sign_conflict": make_move("jars", 8, -28, -32),
        "large_withdrawal": make_move("sack", 0, None, -72_000),
        "large_receipt": make_move("jars", 800, 2800, 3200),
        "unknown_item": make_move("jras", -6, -21, -24),
    }
    stock_counts = [
        count("jars", internal_cansku=1),
        count("sack", internal_cansku=2, calculation_method="gross"),
    ]
    ranked_df = anomalies.movement_anomaly_scores(
        table(strained_spark, "stock_log", *stock_counts),
        table(strained_spark, "stock_moves", *normal_moves, *injected_errors.values()),
    )
    rows = sorted(ranked_df.collect())
    assert {row.reason: float(row.quantity_change_gross_weight) for row in rows} == {
        reason: movement["quantity_change_gross_weight"]
        for reason, movement in injected_errors.items()
    }
    assert [row.anomaly_rank for row in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [
        (row.expected_net, row.expected_gross) for row in rows if "weight" in row.reason
    ] == [(-28, -32)] * 2
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


@pytest.mark.parametrize("movements", [5, 11])
def test_detects_weight_outlier_among_few_movements(spark, movements):
    # The error is synthetic. The other product has a very different unit weight.
    moves = [make_move("jars", -2, -7, -8)] * (movements - 1) + [
        make_move("jars", -2, -7000, -8)
    ]
    moves += [make_move("tubs", -2, -60, -64)] * 40
    log_df = table(
        spark,
        "stock_log",
        count("jars", internal_cansku=1),
        count("tubs", internal_cansku=2),
    )
    (anomaly,) = anomalies.movement_anomaly_scores(
        log_df, table(spark, "stock_moves", *moves)
    ).collect()
    assert (anomaly.quantity_change_net_weight, anomaly.reason) == (
        -7000,
        "net_weight_misfit",
    )


def test_depletion_risk_falls_back_to_recent_usage_without_history(spark):
    log_df = table(spark, "stock_log", count("idle"), count("busy"))
    moves_df = table(spark, "stock_moves", make_move("busy", -9, time="2025-01-20"))
    risk_by_item = {
        row.inventory_id: row.risk
        for row in depletion.depletion_risk(log_df, moves_df, DEPLETION_START).collect()
    }
    assert 0 < risk_by_item["idle"] < 0.2 and 0.8 < risk_by_item["busy"] < 1
