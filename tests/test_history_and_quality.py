"""Tests for the stock card, its derived reports and data quality checks, using hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallybook.operators import catalogue, history, quality, reconciliation, regulatory
from tests.helpers import TODAY, to_multiset, count, line, make_move, table


@pytest.fixture(params=["spark", "strained_spark"])
def ledger(request):
    """Return the stock log and movements for an item that is counted, overdrawn, then recounted under a new SKU.

    The no-op movements skew the data so that the item becomes a hot key.
    """
    session = request.getfixturevalue(request.param)
    log = [
        count("a", "2024-12-01", internal_cansku=1),
        count(
            "A",
            "2025-02-05",
            internal_cansku=2,
            number_of_unit=3,
            quantity_gram=10.5,
            gross_weight=12,
        ),
    ]
    moves = [
        make_move("a", -9, time="2024-11-30"),
        make_move("a", -4, -14, -16, "2024-12-10"),
        make_move("a", 1, 3.5, 4, "2024-12-10"),
        *[make_move("a", time="2024-12-10")] * 30,
        make_move("a", -8, -28, -32, "2025-02-01"),
        make_move("a", -1, -3.5, -4, "2025-02-05"),
        make_move("a", 2, 7, 8, "2025-02-20"),
    ]
    return table(session, "stock_log", *log), table(session, "stock_moves", *moves)


def test_recount_resets_running_balance(ledger):
    card_df = (
        history.stock_card(*ledger)
        .orderBy("time")
        .select("is_count", "unit_change", "unit_balance", "net_balance")
    )
    expected = [
        (True, 0, 10, 35),
        (False, -3, 7, 24.5),
        (False, -8, -1, -3.5),
        (True, 0, 3, 10.5),
        (False, 2, 5, 17.5),
    ]
    assert card_df.collect() == expected


def test_recount_ends_overdraft_and_reports_positive_variance(ledger):
    recount_time = datetime(2025, 2, 5)
    expected_episode = ("a", datetime(2025, 2, 1), recount_time, 1, -1, -4, "count")
    assert history.overdraft_episodes(*ledger).collect() == [expected_episode]
    assert history.recount_variance(*ledger).collect() == [
        ("a", recount_time, datetime(2024, 12, 1), 34, -2, -8, 5, 20)
    ]


def test_recount_transfers_stock_to_new_sku(ledger):
    rollforward_df = history.monthly_stock_rollforward(*ledger, before=TODAY).drop(
        "opening_net", "closing_net"
    )
    assert sorted(rollforward_df.collect()) == [
        (1, date(2024, 12, 1), 0, 0, 3, 10, 7),
        (1, date(2025, 1, 1), 7, 0, 0, 0, 7),
        (1, date(2025, 2, 1), 7, 0, 8, 1, 0),
        (2, date(2025, 2, 1), 0, 2, 0, 3, 5),
    ]


def test_regulatory_return_counts_each_unit_once(ledger):
    session = ledger[0].sparkSession
    product_map = table(
        session, "product_map", {"cansku_labelled": 1, "cansku_bulk": 1}
    )
    shipments = table(
        session, "shipments", line("c", 6, status="Shipped", po_shipdate="2025-02-01")
    )
    report_df = regulatory.build_regulatory_stock_return(
        *ledger, product_map, shipments, before=TODAY
    )
    measures = (
        "opening",
        "produced",
        "received",
        "withdrawn",
        "adjusted",
        "closing",
        "unshipped",
    )
    february_df = report_df.filter("month_start = '2025-02-01'").select(
        "inventory_class", *[f"{name}_units" for name in measures]
    )
    assert february_df.collect() == [
        ("labelled", 7, 0, 0, 8, 1, 0, 2),
        ("unclassified", 0, 0, 2, 0, 3, 5, None),
    ]


def test_ignored_movements_are_tagged_with_reason(spark):
    log = table(spark, "stock_log", count("a", "2025-01-01"), count("undated", None))
    moves_by_reason = {
        "no_id": make_move(None, time=None),
        "no_time": make_move("unknown", time=None),
        "unknown_id": make_move("a "),
        "undated_count": make_move("undated"),
        "at_count": make_move("A", time="2025-01-01"),
        "before_count": make_move("a", time="2024-12-31"),
    }
    ignored_df = quality.find_ignored_movements(
        table(spark, "stock_moves", *moves_by_reason.values(), make_move("a")), log
    )
    expected = [
        (reason, row["inventory_id"]) for reason, row in moves_by_reason.items()
    ]
    assert to_multiset(ignored_df.select("reason", "inventory_id")) == to_multiset(
        expected
    )


def test_classifies_invalid_barcodes(spark):
    # These barcodes are synthetic.
    expected_problems = {
        "02000000000015": None,
        "2000000000015": ("leading_zeros", "02000000000015"),
        "02000000000016": ("not_a_gtin", None),
        "02000000000022": ("not_in_product_map", None),
        "2.0E+12": ("scientific_notation", None),
        " ": ("missing", None),
    }
    forecast = table(
        spark, "forecast", *[{"product_gtin": barcode} for barcode in expected_problems]
    )
    product_map = table(spark, "product_map", {"gtin": "02000000000015"})
    rows = catalogue.find_barcode_problems(
        table(spark, "customer_skus"), forecast, product_map
    ).collect()
    assert {row.barcode: row[-2:] for row in rows} == {
        code: problem for code, problem in expected_problems.items() if problem
    }


def test_only_whitespace_label_variants_split_report_groups(spark):
    locations = ["Vault A", "Vault A", "vault a", "Vault  A ", "Vault B", None]
    log = table(
        spark, "stock_log", *[count("a", location=location) for location in locations]
    )
    assert to_multiset(
        catalogue.find_label_variants({"stock_log": log}).drop("table_name")
    ) == to_multiset(
        [
            ("location", "vault a", 1, "Vault A", False),
            ("location", "Vault  A ", 1, "Vault A", True),
        ]
    )


def test_distinguishes_mistyped_year_from_long_inactivity(spark):
    log = table(
        spark,
        "stock_log",
        *[
            count(item, "2023-12-20")
            for item in ("ahead", "behind", "paused", "revived")
        ],
    )
    dates_by_item = {
        "ahead": ["2024-01-04", "2025-01-09"],
        "behind": ["2023-01-02", "2024-01-05"],
        "paused": ["2024-10-01"],
        "revived": ["2025-01-09", "2025-02-01"],
    }
    moves = table(
        spark,
        "stock_moves",
        *[
            make_move(item, -1, time=day)
            for item in dates_by_item
            for day in dates_by_item[item]
        ],
    )
    misdated_df = quality.find_misdated_movements(moves, log, TODAY).select(
        "inventory_id", "first_day", "year_shift"
    )
    assert to_multiset(misdated_df) == to_multiset(
        [("ahead", date(2025, 1, 9), -1), ("behind", date(2023, 1, 2), 1)]
    )


def test_detects_multiple_mistyped_years_for_frequently_moved_item(spark):
    valid_dates = [f"2024-{month:02}-15" for month in range(1, 13)] + [
        "2025-02-27",
        "2025-03-20",
    ]
    mistyped_dates = ["2025-06-03", "2025-08-09", "2025-12-24", "2026-01-30"]
    moves = table(
        spark,
        "stock_moves",
        *[make_move("a", -1, time=day) for day in valid_dates + mistyped_dates],
    )
    misdated_df = quality.find_misdated_movements(
        moves, table(spark, "stock_log", count("a", "2024-01-01")), TODAY
    )
    assert to_multiset(
        misdated_df.selectExpr("string(first_day)", "year_shift")
    ) == to_multiset((day, -1) for day in mistyped_dates)


def test_regulatory_return_reports_only_weight_in_stock(spark):
    log = [
        count("sold out"),
        count("half sold"),
        count("closed", status="Closed"),
        count("away", status="OutsideLP"),
    ]
    moves = [
        make_move("sold out", -10),
        make_move("half sold", -4),
        make_move("half sold", -1, -3),
        make_move("closed", -8, -28),
    ]
    ledger = table(spark, "stock_log", *log), table(spark, "stock_moves", *moves)
    empty_order_tables = table(spark, "product_map"), table(spark, "shipments")
    report_df = regulatory.build_regulatory_stock_return(
        *ledger, *empty_order_tables, TODAY
    )
    net_columns = [
        f"{name}_net" for name in ("opening", "withdrawn", "adjusted", "closing")
    ]
    february_df = report_df.filter("month_start = '2025-02-01'").select(
        "site", *net_columns, "closing_items"
    )
    assert february_df.collect() == [
        ("off-site", 35, 0, 0, 35, 1),
        ("on-site", 105, 35 + 17 + 28, -7, 18, 1),
    ]


def test_shipment_reconciliation_uses_latest_movement_reason(spark):
    days = ("2025-02-01", "2025-02-02", "2025-02-03")
    entries = enumerate([(days[0], "Sale"), (days[1], "sale"), (days[1], "loss")])
    reasons = [
        {"entry_id": entry_id, "inventory_id": "A", "time": day, "reason": reason}
        for entry_id, (day, reason) in entries
    ]
    reconciled_df = reconciliation.reconcile_shipments(
        table(spark, "stock_log", count("a", internal_cansku=1)),
        table(spark, "stock_moves", *[make_move("a", -2, time=day) for day in days]),
        table(spark, "move_reasons", *reasons),
        table(
            spark,
            "product_map",
            *[{"gtin": gtin, "cansku_labelled": 1} for gtin in ("042", "7")],
        ),
        table(
            spark,
            "shipments",
            line("c", 5, status="Shipped", po_shipdate=days[2]),
            line("?", 1, status="shipped"),
        ),
        table(spark, "customer_skus", *[{"customersku": "C", "productgtin": "42"}] * 2),
    )
    assert to_multiset(reconciled_df) == to_multiset(
        [("00000000000042", date(2025, 2, 1), 5, 2, 3), (None, None, 1, 0, 1)]
    )
