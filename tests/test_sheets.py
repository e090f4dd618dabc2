"""Tests for parsing cells, CSV records and export files. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from tallybook.functions.cells import parse_cell, split_record
from tallybook.functions.dates import pack_date
from tallybook.functions.quantities import rounded_ratio
from tallybook.operators import sheets
from tallybook.schemas import NUMBER, RECORDED_UNITS, TIME
from tallybook.sources.exports import read_exports
from tallybook.streaming.runner import create_streaming_session
from tests.helpers import to_multiset, count, make_export_records, table


def evaluate(spark, transform, cases: dict) -> dict:
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    return dict(input_df.select("text", transform(col("text"))).collect())


def test_parses_decimals(spark):
    valid_cases = {
        " 1.25 ": "1.3",
        "-1.25": "-1.3",
        "+007": "7",
        "999999999.94": "999999999.9",
        "0." + "9" * 60: "1",
    }
    invalid_inputs = [
        "",
        "999999999.95",
        "9" * 60,
        "1e3",
        ".5",
        "5.",
        "1,250.5",
        "12g",
        "#REF!",
        "١",
        "1\n",
        "\t1",
    ]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        evaluate(spark, lambda cell: parse_cell(cell, RECORDED_UNITS), cases) == cases
    )


def test_parses_integers(spark):
    cases = {
        "-12": -12,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "12.0": None,
    }
    assert evaluate(spark, lambda cell: parse_cell(cell, NUMBER), cases) == cases


def test_parses_timestamps(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-2/3",
        "3/2/2025",
        "45700.5",
        "2025-2-3 24:00",
        "2025-2-3 7:5",
        "2025-2-3T07:05",
    ]
    cases = {
        "2024-2-29": datetime(2024, 2, 29),
        " 2025/02/3 7:05 ": datetime(2025, 2, 3, 7, 5),
        "2025-02-03 23:59:59": datetime(2025, 2, 3, 23, 59, 59),
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, lambda cell: parse_cell(cell, TIME), cases) == cases


def test_parses_pack_dates(spark):
    invalid_inputs = [
        "NA",
        "",
        "24/1/5",
        "2024.1.5",
        "2024-1-5 ",
        "2024-02-30",
        "0000-01-01",
    ]
    cases = {
        "2024/1/5": date(2024, 1, 5),
        "2024-01-05": date(2024, 1, 5),
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, pack_date, cases) == cases


def test_ratios_round_half_away_from_zero(spark):
    cases = {
        "1": Decimal("0.13"),
        "-1": Decimal("-0.13"),
        "0.9999999999": Decimal("0.12"),
        "0": 0,
    }
    assert (
        evaluate(
            spark,
            lambda text: rounded_ratio(text.cast("decimal(20,10)"), lit(8), 2),
            cases,
        )
        == cases
    )


def test_split_record_follows_rfc_4180(spark):
    long_note = 'say "hi", ' * 20_000
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","12""","","x\ny"': ["a,b", '12"', "", "x\ny"],
        '"' + long_note.replace('"', '""') + '"': [long_note],
    } | dict.fromkeys(['a,"cut', 'a"b', '"a"b', ' "a"', "a\nb"])
    assert evaluate(spark, split_record, cases) == cases


def test_validation_assigns_one_outcome_per_record_and_reports_first_invalid_column(
    spark,
):
    cases = {
        "a,2025-02-03,1,,": ("loaded", None, None),
        " , ,": ("skipped", None, None),
        "a,2025-02-03,1": ("rejected", "bad_shape", None),
        "a,yesterday,x,,": ("rejected", "bad_time", "time"),
        "a,2025-02-03,1,2g,x": ("rejected", "bad_number", "quantity_change_net_weight"),
    }
    records = make_export_records("stock_moves", *cases) * 2 + make_export_records(
        "Stock_Moves", "a,,,,", export_id=2
    )
    validated_df = sheets.validate_records(table(spark, "sheet_rows", *records)).filter(
        "row_no > 1"
    )
    expected = [*cases.values(), ("rejected", "unknown_sheet", None)]
    assert to_multiset(
        validated_df.select("outcome", "reason", "column_name")
    ) == to_multiset(expected)


def test_merge_counts_upserts_latest_count_unless_existing_row_is_newer(spark):
    log_df = table(
        spark,
        "stock_log",
        count("a"),
        count("A"),
        count("b", "2025-02-01"),
        count(None),
    )
    new_counts = [
        count("a", "2025-01-05", note="late"),
        count("a", "2025-01-03"),
        count("b"),
        count("c"),
        count("d", None),
    ]
    updates_df = table(spark, "stock_log", *new_counts).selectExpr(
        "*", "1 AS export_id", "9 - day(time) AS row_no"
    )
    merged_df = sheets.merge_counts(log_df, updates_df)
    expected = [
        ("a", "late", "updated"),
        ("b", None, "kept"),
        ("c", None, "inserted"),
        (None, None, "kept"),
    ]
    assert to_multiset(
        merged_df.select("inventory_id", "note", "action")
    ) == to_multiset(expected)
    assert to_multiset(
        sheets.merge_counts(merged_df, updates_df).drop("action")
    ) == to_multiset(merged_df.drop("action"))


def test_read_exports_splits_files_into_numbered_records(spark, tmp_path):
    files = {
        "sheet=stock_moves/export_id=7": 'head\r\n"two\r\nlines",x\r\n\r\n12" box,y\nlast,"cut\noff',
        "sheet=to do/export_id=8/first_row=41": "a\nb\n",
    }
    for partition_dir, text in files.items():
        (tmp_path / partition_dir).mkdir(parents=True)
        (tmp_path / partition_dir / "export.csv").write_bytes(text.encode())
    first_export_records = [
        "head",
        '"two\r\nlines",x',
        "",
        '12" box,y',
        'last,"cut\noff',
    ]
    expected = [
        (7, row_no, "stock_moves", text)
        for row_no, text in enumerate(first_export_records, 1)
    ]
    assert to_multiset(read_exports(spark, tmp_path)) == to_multiset(
        [*expected, (8, 41, "to do", "a"), (8, 42, "to do", "b")]
    )


def test_read_exports_preserves_records_across_input_splits(strained_spark, tmp_path):
    session = create_streaming_session(strained_spark, state_partitions=8)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    templates = [
        '{},"a\nb"',
        '"{}\n\n"",x\n","\n"',
        '12" box,{}',
        "{}",
        '"\n",{}',
        '"{}"x"',
    ]
    records = [templates[index % 7 % 6].format(index) for index in range(600)]
    partition_dir = tmp_path / "sheet=shipments/export_id=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "export.csv").write_text("\n".join(records) + "\n")
    assert to_multiset(
        read_exports(session, tmp_path).select("row_no", "csv_text")
    ) == to_multiset(enumerate(records, 1))


def test_missing_export_id_error_includes_file_name(spark, tmp_path):
    (tmp_path / "stray.csv").write_text("a\n")
    with pytest.raises(PySparkException, match="no export_id.*stray.csv"):
        read_exports(spark, tmp_path).collect()
