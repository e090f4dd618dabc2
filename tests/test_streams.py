"""Tests for streaming jobs over multiple out-of-order batches, including recovery from a mid-batch failure."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.queries import demand_sql, streams, streams_sql, supplies_sql
from tallybook.sources.inputs import ChangedInputError, load_source
from tallybook.sources.tables import MissingTableError, StoredTable
from tallybook.streaming import ledgers
from tallybook.streaming.runner import read_input_stream
from tests.helpers import (
    TODAY,
    make_arrow_table,
    to_multiset,
    count,
    make_move,
    run_sql,
    table,
)
from tests.messy import generate_messy_tables


def append_input_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = input_dir / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "streamed", "stopped_table", "sql"),
    [
        (
            streams.stream_sheet_ingest,
            ["sheet_rows"],
            "quarantine",
            streams_sql.SHEET_ACCOUNTS,
        ),
        (
            streams.stream_stock_position,
            ["stock_moves"],
            "stock_move_totals",
            streams_sql.STOCK_BALANCES,
        ),
        (
            streams.stream_stock_position,
            ["stock_moves"],
            "stock_report",
            streams_sql.STOCK_BALANCES,
        ),
        (
            streams.stream_supply_totals,
            ["supply_moves"],
            "supply_move_totals",
            supplies_sql.SUPPLY_MOVE_TOTALS,
        ),
        (
            streams.stream_daily_flow,
            ["stock_moves", "supply_moves"],
            "daily_flow",
            streams_sql.DAILY_FLOW,
        ),
        (
            streams.stream_low_stock_alerts,
            ["stock_moves"],
            "stock_move_totals",
            streams_sql.LOW_STOCK_ALERTS,
        ),
        (
            streams.stream_low_stock_alerts,
            ["stock_moves"],
            "low_stock_alerts",
            streams_sql.LOW_STOCK_ALERTS,
        ),
        (
            streams.stream_order_summary,
            ["shipments"],
            "order_groups",
            demand_sql.ORDER_SUMMARY,
        ),
    ],
    ids=[
        "sheets",
        "position half done",
        "position",
        "totals",
        "flow",
        "alerts half done",
        "alerts",
        "orders",
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, messy_inputs, tmp_path, stop_once, job, streamed, stopped_table, sql
):
    tables = generate_messy_tables(seed=1)
    input_dir = tmp_path / "inputs"
    output_dir = str(tmp_path / "output")
    for name in tables.keys() - streamed:
        append_input_file(input_dir, name, tables[name])

    def run_batch(batch_index: int):
        for name in streamed:
            append_input_file(input_dir, name, tables[name][batch_index::3])
        return job(spark, str(input_dir), output=output_dir)

    run_batch(0)
    stop_once(stopped_table, committed=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(1)
    assert to_multiset(run_batch(2)) == to_multiset(run_sql(sql, messy_inputs)[1])


def test_late_move_restores_retired_item(spark, tmp_path):
    append_input_file(tmp_path, "stock_log", [count("a"), count("unmoved")])

    def apply_move_and_get_units(move: dict) -> dict:
        append_input_file(tmp_path, "stock_moves", [move])
        report_df = streams.stream_stock_position(
            spark, str(tmp_path), output=f"{tmp_path}/output"
        )
        return {row.inventory_id: row.quantity_unit for row in report_df.collect()}

    assert apply_move_and_get_units(make_move("a", -10, -35, -40, "2025-01-09")) == {
        "unmoved": 10
    }
    assert apply_move_and_get_units(make_move("A", 2, 7, 8, "2025-01-03")) == {
        "unmoved": 10,
        "a": 2,
    }


def test_restart_on_later_date_refreshes_status_of_items_without_new_moves(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "stock_log",
        [count("emptied"), count("early", pack_on_date="2025-03-05")],
    )
    append_input_file(tmp_path, "stock_moves", [make_move("emptied", -10, -35, -40)])

    def run_and_get_statuses(as_of_date: date) -> dict:
        report_df = streams.stream_stock_position(
            spark, str(tmp_path), as_of_date, output=f"{tmp_path}/output"
        )
        return {row.inventory_id: row.product_status for row in report_df.collect()}

    assert run_and_get_statuses(TODAY) == {
        "emptied": "outside-vault",
        "early": "error_POD",
    }
    assert run_and_get_statuses(date(2025, 4, 1)) == {"early": "in-vault"}


def test_restart_fails_if_stock_log_changed(spark, tmp_path):
    append_input_file(tmp_path, "stock_log", [count("a")])
    append_input_file(tmp_path, "stock_moves", [make_move("a", -1)])
    streams.stream_stock_position(spark, str(tmp_path), output=f"{tmp_path}/output")
    append_input_file(tmp_path, "stock_log", [count("a", "2025-02-20")])
    with pytest.raises(ChangedInputError, match="stock_log changed"):
        streams.stream_stock_position(spark, str(tmp_path), output=f"{tmp_path}/output")


def test_read_input_stream_rejects_stored_table_instead_of_treating_it_as_empty(
    spark, tmp_path
):
    StoredTable(spark, f"{tmp_path}/stock_moves").replace(
        table(spark, "stock_moves", make_move("a", -1))
    )
    with pytest.raises(MissingTableError, match="plain Parquet"):
        read_input_stream(spark, tmp_path, "stock_moves")


def test_running_stream_opens_updates_and_clears_alerts(spark, tmp_path):
    append_input_file(tmp_path, "stock_log", [count("a", internal_cansku=1)])
    append_input_file(
        tmp_path, "product_map", [{"gtin": "01", "cansku_labelled": 1}] * 2
    )
    append_input_file(
        tmp_path,
        "forecast",
        [{"product_gtin": "01", "qty": 8}, {"product_gtin": "unstocked", "qty": 5}],
    )
    append_input_file(tmp_path, "stock_moves", [])
    static_dfs = [
        load_source(spark, tmp_path, name)
        for name in ("stock_log", "product_map", "forecast")
    ]
    output_dir = f"{tmp_path}/output"
    moves_stream = read_input_stream(spark, tmp_path, "stock_moves")
    query = ledgers.stream_low_stock_alerts(
        moves_stream, *static_dfs, output_dir, TODAY, every="1 second"
    )
    try:
        for units, expected_deficits in [(-3, {"01": 1}), (-4, {"01": 5}), (5, {})]:
            append_input_file(tmp_path, "stock_moves", [make_move("a", units)])
            query.processAllAvailable()
            alerts_df = ledgers.get_alerts_table(spark, output_dir).read()
            assert {
                row.productgtin: row.deficit_units for row in alerts_df.collect()
            } == {"unstocked": 5} | expected_deficits
    finally:
        query.stop()
