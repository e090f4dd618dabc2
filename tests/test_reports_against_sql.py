"""Tests that compare each report with its reference SQL on sample, messy and empty inputs."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybook.queries import (
    demand_sql,
    reports,
    stock_sql,
    streams_sql,
    supplies_sql,
    workings_sql,
)
from tallybook.schemas import PUBLISHED_SCHEMAS
from tests.helpers import to_multiset, run_sql

REPORTS = reports()

# Reports whose reference SQL cannot be looked up by report name.
SQL_OVERRIDES = {
    "distinct_summary": demand_sql.ORDER_SUMMARY,
    "load_source": workings_sql.STOCK_LOG,
    "plan_bulk_stock": demand_sql.PLAN_BULK_STOCK,
    "plan_labelled_stock": demand_sql.PLAN_LABELLED_STOCK,
    "plan_packaged_stock": demand_sql.PLAN_PACKAGED_STOCK,
    "publish_table": demand_sql.UNSTOCKED_PLAN,
    "sort_by_category": supplies_sql.SUPPLY_POSITION,
    "sort_by_sku": stock_sql.STOCK_REPORT,
    "stack_demand": demand_sql.STACK_DEMAND,
    "stream_daily_flow": streams_sql.DAILY_FLOW,
    "stream_low_stock_alerts": streams_sql.LOW_STOCK_ALERTS,
    "stream_order_summary": demand_sql.ORDER_SUMMARY,
    "stream_sheet_ingest": streams_sql.SHEET_ACCOUNTS,
    "stream_stock_position": streams_sql.STOCK_BALANCES,
    "stream_supply_totals": supplies_sql.SUPPLY_MOVE_TOTALS,
    "timed_totals": stock_sql.STOCK_MOVE_TOTALS,
}

# Other test modules validate these reports against brute-force results or holdout data.
REPORTS_WITHOUT_SQL = {
    "approx_active_items",
    "approx_busiest_items",
    "approx_withdrawal_quantiles",
    "complete_order_selection",
    "cycle_count_sample",
    "demand_forecast",
    "depletion_risk",
    "estimate_net_deltas",
    "movement_anomaly_scores",
    "product_families",
    "recall_groups",
    "suggest_order_products",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(name: str) -> str:
    return SQL_OVERRIDES.get(name) or getattr(
        importlib.import_module(f"{REPORTS[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "sample_inputs"),
        ("strained_spark", "messy_inputs"),
        ("spark", "empty_inputs"),
    ],
    ids=["sample", "messy", "empty"],
)
def outcomes(request):
    """Yield the input path and a future for each selected report.

    The reports run in a thread pool because small Spark jobs finish much faster when run concurrently.
    """
    session, inputs = map(request.getfixturevalue, request.param)
    selected_reports = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_report(name: str):
        report_df = REPORTS[name](session, inputs)
        return report_df, report_df.collect()

    pool = ThreadPoolExecutor(6)
    yield inputs, {name: pool.submit(run_report, name) for name in selected_reports}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_scalable_plan_and_expected_output(name, outcomes, capsys):
    inputs, futures = outcomes
    report_df, rows = futures.pop(name).result()

    report_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    if name in PUBLISHED_SCHEMAS:
        assert report_df.schema.simpleString() == PUBLISHED_SCHEMAS[name].simpleString()
    if name not in REPORTS_WITHOUT_SQL:
        expected_columns, expected_rows = run_sql(get_reference_sql(name), inputs)
        assert report_df.columns == expected_columns
        assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize(
    "name", ["stock_move_totals", "stock_card", "overdraft_episodes"]
)
def test_report_matches_sql_for_hot_key_with_few_ties(
    name, strained_spark, sample_inputs
):
    assert to_multiset(REPORTS[name](strained_spark, sample_inputs)) == to_multiset(
        run_sql(get_reference_sql(name), sample_inputs)[1]
    )
