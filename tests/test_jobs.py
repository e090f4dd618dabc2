"""Tests for failure recovery and idempotency of the batch jobs."""

from __future__ import annotations

import csv
import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallybook.operators import snapshots
from tallybook.plans import (
    deliveries,
    export,
    incremental,
    ingest,
    period_close,
    refresh,
)
from tallybook.queries import demand_sql, jobs, jobs_sql, stock_sql, supplies_sql
from tallybook.schemas import PUBLISHED_SCHEMAS, SHEET_NAMES
from tallybook.sources.inputs import ChangedInputError, SchemaError, Sources
from tallybook.sources.published import get_published_table
from tallybook.sources.tables import MissingTableError
from tests.helpers import (
    TODAY,
    make_arrow_table,
    to_multiset,
    count,
    make_move,
    make_export_records,
    run_sql,
    table,
    write_inputs,
)

JOB_SQL = {"stock": stock_sql, "supply": supplies_sql, "demand": demand_sql}


def expected(sql: str, inputs: str):
    return to_multiset(run_sql(sql, inputs)[1])


def get_published_tables(spark, output_dir):
    return {
        (job, name): get_published_table(spark, f"{output_dir}/{job}", name)
        for job, names in refresh.JOB_TABLES.items()
        for name in names
    }


def test_refresh_resumes_after_failure_and_overwrites_after_success(
    spark, messy_inputs, tmp_path, stop_once
):
    tables = get_published_tables(spark, tmp_path)
    stop_once("bulk_summary")
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_all(Sources(spark, messy_inputs), tmp_path, TODAY)
    position_files = tables["stock", "stock_position"].read().inputFiles()
    assert not Path(tables["stock", "bulk_summary"].path).exists()

    totals = to_multiset(
        refresh.refresh_all(Sources(spark, messy_inputs), tmp_path, TODAY)
    )
    assert totals == expected(jobs_sql.REFRESH_ALL, messy_inputs)
    assert tables["stock", "stock_position"].read().inputFiles() == position_files
    for (job, name), published_table in tables.items():
        written_df = spark.read.parquet(published_table.path)
        assert written_df.schema == PUBLISHED_SCHEMAS[name]
        assert to_multiset(written_df) == expected(
            getattr(JOB_SQL[job], name.upper()), messy_inputs
        )

    original_files = set(tmp_path.rglob("*.parquet"))
    assert (
        to_multiset(refresh.refresh_all(Sources(spark, messy_inputs), tmp_path, TODAY))
        == totals
    )
    assert original_files.isdisjoint(tmp_path.rglob("*.parquet"))
    assert {
        (job, name, pq.read_table(published_table.path).num_rows)
        for (job, name), published_table in tables.items()
    } == {row[:3] for row in totals}


def test_stock_position_preserves_site_specific_columns(spark, tmp_path):
    inputs = write_inputs(tmp_path / "inputs", stock_moves=[make_move("a", -4)])
    extra_columns = {
        "Shelf no.": [7, None],
        "item": ["x", "y"],
        "unit_change": [[1], []],
    }
    log = make_arrow_table("stock_log", [count("a"), count("b")])
    pq.write_table(
        pa.table(dict(zip(log.column_names, log.columns)) | extra_columns),
        f"{inputs}/stock_log.parquet",
    )
    refresh.refresh_stock(Sources(spark, inputs), f"{tmp_path}/stock", TODAY)
    published_table = pq.read_table(tmp_path / "stock/stock_position").sort_by(
        "inventory_id"
    )
    schema_columns = PUBLISHED_SCHEMAS["stock_position"].names
    assert published_table.column_names == [
        *schema_columns[:-6],
        *extra_columns,
        *schema_columns[-6:],
    ]
    assert published_table.select(
        [*extra_columns, "unit_rt"]
    ).to_pydict() == extra_columns | {"unit_rt": [6, 10]}


def test_partial_refresh_restarts_when_input_changes(spark, tmp_path):
    inputs = write_inputs(tmp_path / "inputs", stock_log=[count("a")])
    refresh.refresh_all(
        Sources(spark, inputs), tmp_path / "output", TODAY, stock_only=True
    )
    write_inputs(tmp_path / "inputs", stock_log=[count("a"), count("b")])
    totals_df = refresh.refresh_all(Sources(spark, inputs), tmp_path / "output", TODAY)
    assert totals_df.filter("table_name = 'stock_report'").first().row_count == 2


def test_refresh_writes_nothing_when_input_schema_is_invalid(spark, tmp_path):
    inputs = write_inputs(tmp_path / "inputs")
    pq.write_table(
        make_arrow_table("forecast", []).drop_columns("qty"),
        f"{inputs}/forecast.parquet",
    )
    with pytest.raises(SchemaError, match=r"forecast\.qty"):
        refresh.refresh_all(Sources(spark, inputs), tmp_path / "output", TODAY)
    assert not (tmp_path / "output").exists()


def test_demand_job_requires_published_stock_summaries(spark, empty_inputs, tmp_path):
    with pytest.raises(MissingTableError, match="labelled_summary"):
        refresh.refresh_demand(
            Sources(spark, empty_inputs), f"{tmp_path}/stock", f"{tmp_path}/demand"
        )
    assert not (tmp_path / "demand").exists()


def test_export_writes_latest_reports_in_sorted_order(spark, messy_inputs, tmp_path):
    for day in (date(2024, 12, 31), TODAY):
        export.export_stock_reports(Sources(spark, messy_inputs), tmp_path, day)
    for name in export.EXPORTED_REPORTS:
        rows = expected(getattr(stock_sql, name.upper()), messy_inputs)
        assert (
            to_multiset(export.get_export_table(spark, tmp_path, name).read()) == rows
        )
        assert (
            spark.read.csv(
                f"{tmp_path}/{name}", header=True, multiLine=True, escape='"'
            ).count()
            == rows.total()
        )

    skus = []
    for path in sorted(tmp_path.glob("bulk_details/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows = csv.DictReader(file)
            assert rows.fieldnames == PUBLISHED_SCHEMAS["bulk_details"].names
            skus += [int(row["cansku_bulk"]) for row in rows]
    assert skus and skus == sorted(skus)


def test_ingest_deduplicates_overlapping_and_retried_loads(
    spark, messy_inputs, tmp_path, stop_once
):
    records_df = Sources(spark, messy_inputs)["sheet_rows"]
    stop_once("shipments")
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.ingest_records(records_df.filter("row_no < 25"), tmp_path)
    for _ in range(2):
        ingest.ingest_records(records_df, tmp_path)

    assert to_multiset(ingest.summarize_loads_by_export(spark, tmp_path)) == expected(
        jobs_sql.EXPORT_ACCOUNTS, messy_inputs
    )
    assert to_multiset(ingest.get_quarantine_table(spark, tmp_path).read()) == expected(
        jobs_sql.SHEET_REJECTS, messy_inputs
    )
    for sheet in SHEET_NAMES:
        loaded_sql = f"SELECT * EXCLUDE (sheet) FROM ({jobs_sql.loaded(sheet)})"
        assert to_multiset(
            ingest.get_loaded_table(spark, tmp_path, sheet).read()
        ) == expected(loaded_sql, messy_inputs)


def test_movement_load_is_idempotent(spark, messy_inputs, tmp_path):
    first_run, second_run = (
        to_multiset(jobs.load_movement_sheets(spark, messy_inputs, output=tmp_path))
        for _ in range(2)
    )
    assert first_run == second_run
    appended_count = sum(
        occurrences for row, occurrences in first_run.items() if row[2] == "stock_moves"
    )
    count_before, count_after = (
        Sources(spark, location)["stock_moves"].count()
        for location in (messy_inputs, tmp_path)
    )
    assert count_after == count_before + appended_count


@pytest.mark.parametrize(
    "job", [jobs.upsert_stock_counts, jobs.upsert_order_lines, jobs.clean_ship_dates]
)
def test_update_job_is_idempotent(spark, messy_inputs, tmp_path, job):
    first_run, second_run = (
        to_multiset(job(spark, messy_inputs, output=tmp_path).drop("action"))
        for _ in range(2)
    )
    assert first_run == second_run


def test_refresh_from_sheets_handles_out_of_order_batches_and_failures(
    spark, messy_inputs, tmp_path, stop_once
):
    sources = Sources(spark, messy_inputs)
    later_df, earlier_df = (
        sources["sheet_rows"].filter(f"export_id {condition}")
        for condition in (">= 6", "< 8")
    )
    stop_once("inputs/supply_log")
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.refresh_from_sheets(sources, later_df, tmp_path, TODAY)
    totals_df = deliveries.refresh_from_sheets(sources, earlier_df, tmp_path, TODAY)
    assert to_multiset(totals_df) == expected(
        jobs_sql.REFRESH_FROM_SHEETS, messy_inputs
    )


def test_incremental_totals_are_correct_after_failure_and_replay(
    spark, messy_inputs, tmp_path, stop_once
):
    sources = Sources(spark, messy_inputs)
    records_df = sources["sheet_rows"]
    incremental.update_stock_totals(sources, records_df.filter("row_no < 15"), tmp_path)
    stop_once("stock_move_totals")
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.update_stock_totals(
            sources, records_df.filter("row_no < 30"), tmp_path
        )
    for _ in range(2):
        totals_df = incremental.update_stock_totals(
            sources, records_df.filter("row_no > 25"), tmp_path
        )
        assert to_multiset(totals_df) == expected(
            jobs_sql.INCREMENTAL_STOCK_TOTALS, messy_inputs
        )


def test_incremental_totals_write_only_changed_items(spark, tmp_path):
    items = ("untouched", "moved", "recounted")
    moves = [make_move(item, -1) for item in items]
    inputs = write_inputs(
        tmp_path / "inputs", stock_log=map(count, items), stock_moves=moves
    )
    records = make_export_records("stock_moves", "MOVED,2025-01-05,-2,,")
    records += make_export_records(
        "stock_log", "recounted,2025-02-20" + "," * 16, export_id=2
    )
    totals_df = incremental.update_stock_totals(
        Sources(spark, inputs), table(spark, "sheet_rows", *records), tmp_path
    )
    assert {row.inventory_id: row.unit_change for row in totals_df.collect()} == {
        "untouched": -1,
        "moved": -3,
    }
    written_df = incremental.get_totals_table(spark, tmp_path).read_last_change()
    assert [row.inventory_id for row in written_df.collect()] == ["moved"]


def test_period_close_preserves_balances_and_movements(
    spark, messy_inputs, tmp_path, stop_once
):
    def collect_current_balances(sources):
        balances_df = snapshots.compute_latest_count_balances(
            sources["stock_log"], sources["stock_moves"], TODAY
        )
        return to_multiset(balances_df.drop("count_time"))

    original_sources = Sources(spark, messy_inputs)
    period_close.close_stock_period(original_sources, tmp_path, date(2025, 1, 1))
    assert collect_current_balances(
        Sources(spark, tmp_path)
    ) == collect_current_balances(original_sources)

    stop_once("stock_moves")
    with pytest.raises(RuntimeError, match="stopped"):
        period_close.close_stock_period(
            Sources(spark, tmp_path), tmp_path, date(2025, 2, 1)
        )
    for _ in range(2):
        period_close.close_stock_period(
            Sources(spark, tmp_path), tmp_path, date(2025, 2, 1)
        )
    post_close_sources = Sources(spark, tmp_path)
    assert collect_current_balances(post_close_sources) == collect_current_balances(
        original_sources
    )

    archive_df = period_close.get_archive_table(spark, tmp_path).read()
    assert to_multiset(
        archive_df.drop("month").union(post_close_sources["stock_moves"])
    ) == to_multiset(original_sources["stock_moves"])
    assert archive_df.agg(F.max("month")).first()[0] == date(2025, 1, 1)
    assert list(tmp_path.glob("stock_moves_archive/*/month=2024-12-01/*.parquet"))


def collect_movements_after_close(spark, output_dir):
    archive_df = period_close.get_archive_table(spark, output_dir).read()
    return to_multiset(
        archive_df.drop("month").union(Sources(spark, output_dir)["stock_moves"])
    )


def test_period_close_includes_late_arriving_movement_and_archives_each_once(
    spark, tmp_path, stop_once
):
    log = [count("a", "2023-06-01")]
    output_dir = tmp_path / "output"
    moves = [
        make_move("a", -1, time=day)
        for day in ("2023-07-01", "2024-07-01", "2025-02-01")
    ]
    inputs = write_inputs(tmp_path / "inputs", stock_log=log, stock_moves=moves)
    stop_once("stock_moves")
    with pytest.raises(RuntimeError, match="stopped"):
        period_close.close_stock_period(
            Sources(spark, inputs), output_dir, date(2024, 1, 1)
        )

    write_inputs(tmp_path / "inputs", stock_log=log, stock_moves=[*moves, moves[0]])
    for year, archived_count in ((2024, 2), (2025, 3), (2025, 3)):
        (closing_row,) = period_close.close_stock_period(
            Sources(spark, inputs), output_dir, date(year, 1, 1)
        ).collect()
        assert (closing_row.folded_moves, closing_row.number_of_unit) == (
            archived_count,
            10 - archived_count,
        )
        assert collect_movements_after_close(spark, output_dir) == to_multiset(
            Sources(spark, inputs)["stock_moves"]
        )
    with pytest.raises(ChangedInputError, match="later day"):
        period_close.close_stock_period(
            Sources(spark, inputs), output_dir, date(2024, 1, 1)
        )


def test_incomplete_in_place_period_close_blocks_next_close(spark, tmp_path, stop_once):
    inputs = write_inputs(
        tmp_path / "inputs", stock_log=[count("a")], stock_moves=[make_move("a", -1)]
    )
    period_close.close_stock_period(Sources(spark, inputs), tmp_path, date(2025, 1, 1))
    stop_once("stock_moves")
    with pytest.raises(RuntimeError, match="stopped"):
        period_close.close_stock_period(
            Sources(spark, tmp_path), tmp_path, date(2025, 3, 1)
        )
    with pytest.raises(ChangedInputError, match="finish that one first"):
        period_close.close_stock_period(
            Sources(spark, tmp_path), tmp_path, date(2025, 4, 1)
        )


def test_incremental_batch_without_recounts_skips_ledger_scan(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "inputs", stock_log=[count("a")], stock_moves=[make_move("a", -1)]
    )
    sources = Sources(spark, inputs)
    incremental.update_stock_totals(sources, table(spark, "sheet_rows"), tmp_path)
    # Corrupt the ledger file but preserve its size and mtime, so that only a read can detect the change.
    ledger_path = Path(inputs, "stock_moves.parquet")
    original_stat = ledger_path.stat()
    ledger_path.write_bytes(bytes(original_stat.st_size))
    os.utime(ledger_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    records_df = table(
        spark, "sheet_rows", *make_export_records("stock_moves", "a,2025-01-05,-2,,")
    )
    assert (
        incremental.update_stock_totals(sources, records_df, tmp_path)
        .first()
        .unit_change
        == -3
    )


def test_refresh_from_sheets_rejects_changed_inputs(spark, tmp_path, stop_once):
    inputs = write_inputs(tmp_path / "inputs", stock_log=[count("a")])
    stop_once("quarantine")
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.refresh_from_sheets(
            Sources(spark, inputs),
            table(spark, "sheet_rows"),
            tmp_path / "output",
            TODAY,
        )
    write_inputs(tmp_path / "inputs", stock_log=[count("a"), count("b")])
    with pytest.raises(ChangedInputError):
        deliveries.refresh_from_sheets(
            Sources(spark, inputs),
            table(spark, "sheet_rows"),
            tmp_path / "output",
            TODAY,
        )
