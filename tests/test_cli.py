"""Tests for the command-line interface."""

from __future__ import annotations

from tallybook.cli import main
from tests.helpers import count, make_move, write_inputs


def test_refresh_from_sheets_publishes_reports(spark, tmp_path, capsys):
    input_dir = write_inputs(tmp_path / "inputs", stock_log=[count("12-3")])
    output_dir = str(tmp_path / "output")
    export_dir = tmp_path / "exports/sheet=stock_moves/export_id=1"
    export_dir.mkdir(parents=True)
    (export_dir / "moves.csv").write_text(
        "id,time,units,net,gross\n12-3,2025/2/3 7:05,-4,-14,-14\n"
    )

    path_args = [
        "--exports",
        f"{tmp_path}/exports",
        "--inputs",
        input_dir,
        "--output",
        output_dir,
    ]
    assert main(["refresh-from-sheets", *path_args]) == 0
    assert "demand_vs_stock" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "SELECT * FROM stock_report",
                "--output",
                output_dir,
                "--save",
                f"{tmp_path}/saved",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/saved").first().quantity_unit == 6


def test_each_refresh_updates_catalog_views(spark, tmp_path):
    spark.sql("CREATE DATABASE published")
    for day, expected_count in (("2025-02-11", 1), ("2025-04-01", 0)):
        input_dir = write_inputs(
            tmp_path / day,
            stock_log=[count("a")],
            stock_moves=[make_move("a", -10, -35)],
        )
        options = [
            "--inputs",
            input_dir,
            "--output",
            f"{tmp_path}/out put",
            "--database",
            "published",
        ]
        assert main(["refresh", "--job", "stock", "--report-date", day, *options]) == 0
        assert (
            spark.newSession().table("published.stock_report").count() == expected_count
        )


def test_report_respects_day_option(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", stock_log=[count("a")], stock_moves=[make_move("a", -4)]
    )
    for day, expected_units in (("2025-02-09", 10), ("2025-02-10", 6)):
        save_path = f"{tmp_path}/{day}"
        assert (
            main(
                [
                    "report",
                    "stock_position_as_of",
                    "--inputs",
                    input_dir,
                    "--day",
                    day,
                    "--save",
                    save_path,
                ]
            )
            == 0
        )
        assert spark.read.parquet(save_path).first().unit_rt == expected_units


def test_user_errors_are_reported_in_one_line(spark, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--job",
                "supply",
                "--inputs",
                str(tmp_path),
                "--output",
                f"{tmp_path}/output",
            ]
        )
        == 1
    )
    assert "there is no table supply_log" in capsys.readouterr().err
    assert (
        main(
            ["report", "open_orders", "--inputs", str(tmp_path), "--day", "2025-01-01"]
        )
        == 1
    )
    assert "open_orders takes no --day" in capsys.readouterr().err
    assert (
        main(
            [
                "report",
                "stream_daily_flow",
                "--inputs",
                str(tmp_path),
                "--every",
                "1 minute",
            ]
        )
        == 1
    )
    assert "--every needs an --output" in capsys.readouterr().err


def test_list_shows_report_descriptions(capsys):
    assert main(["list"]) == 0
    assert "fifo_pick_list                The items to pick" in capsys.readouterr().out
