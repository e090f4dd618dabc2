"""Tests for source loading and the read and write guarantees of stored tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallybook.schemas import INPUT_SCHEMAS, NUMBER, TEXT, UNITS, build_schema
from tallybook.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    get_shared_dir,
)
from tallybook.sources.folders import Folder
from tallybook.sources.inputs import SchemaError, Sources, load_source, normalize_types
from tallybook.sources.published import CsvTable, PublishedTable, publish_table
from tallybook.sources.tables import KeyedTable, MissingTableError, StoredTable
from tests.helpers import to_multiset, table

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=NUMBER)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_normalize_types_casts_to_declared_schema(spark):
    raw_df = spark.range(1).selectExpr(
        "12 AS Inventory_ID",
        "'2025/2/3 7:05' AS TIME",
        "' -1.25 ' AS quantity_change_unit",
        "'' AS quantity_change_net_weight",
        "2.5D AS quantity_change_gross_weight",
        "'kept' AS `entered by`",
    )
    typed_df = normalize_types(raw_df, "stock_moves")
    assert typed_df.schema.simpleString() == INPUT_SCHEMAS["stock_moves"].simpleString()
    assert tuple(typed_df.first()) == (
        "12",
        datetime(2025, 2, 3, 7, 5),
        Decimal("-1.3"),
        None,
        Decimal("2.5"),
    )
    assert (
        normalize_types(raw_df, "stock_moves", keep_extra=True).first()["entered by"]
        == "kept"
    )


@pytest.mark.parametrize(
    "qty", ["'12g' AS qty", "1e9 AS qty", "array(1) AS qty", "1 AS quantity"]
)
def test_schema_error_includes_column_name(spark, tmp_path, qty):
    forecast_df = spark.range(1).selectExpr(
        "'01' AS product_gtin", "'tea' AS product_name", qty
    )
    forecast_df.write.parquet(f"{tmp_path}/forecast")
    with pytest.raises(SchemaError, match=r"forecast\.qty"):
        Sources(spark, tmp_path).check(["forecast"])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="forecast"):
        load_source(spark, tmp_path, "forecast")


def test_loads_sources_from_catalog_or_stored_table(spark, tmp_path, empty_inputs):
    forecast_df = table(spark, "forecast", {"qty": 1})
    forecast_df.write.saveAsTable("default.forecast")
    StoredTable(spark, f"{tmp_path}/forecast").replace(forecast_df)
    for location in ("catalog:default", tmp_path):
        sources = Sources(spark, [location, empty_inputs])
        assert to_multiset(sources["forecast"]) == to_multiset(forecast_df)
        assert sources.address("shipments") == f"{empty_inputs}/shipments.parquet"
        assert sources.fingerprint(["forecast"]) != sources.fingerprint(
            ["forecast", "shipments"]
        )


def test_loads_source_from_spreadsheet_csv(spark, tmp_path):
    csv_text = (
        'Product_GTIN,QTY,product_name\r\n0042, 7.25 ,"Tea, ""green""\nloose"\r\n,,\r\n'
    )
    (tmp_path / "forecast.csv").write_bytes(csv_text.encode("utf-8-sig"))
    forecast_df = load_source(spark, tmp_path, "forecast")
    assert to_multiset(forecast_df) == to_multiset(
        [("0042", 'Tea, "green"\nloose', Decimal("7.3")), (None, None, None)]
    )


def test_publish_table_casts_to_schema_and_fills_missing_columns(spark, tmp_path):
    df = spark.range(1).selectExpr("12.25 AS b", "id")
    published_df = publish_table(df, build_schema(a=TEXT, b=UNITS), tmp_path / "table")
    assert published_df.dtypes == [("a", "string"), ("b", "decimal(18,1)")]
    assert tuple(published_df.first()) == (None, Decimal("12.3"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    stored_table.replace(make_key_value_df(spark, ("old", 0)))
    stored_table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        stored_table.replace(
            spark.range(8).selectExpr(
                "'x' AS key", "if(id < 7, id, raise_error('stop')) AS value"
            )
        )
    stored_table.append(make_key_value_df(spark, ("b", 2)))
    assert to_multiset(stored_table.read()) == to_multiset([("a", 1), ("b", 2)])


def test_keyed_table_upserts_and_deletes_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS", 3)
    keyed_table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for change in [
        {"a": [1, 1], None: [2], "b": [3]},
        {"a": [4]},
        {None: [], "c": [5]},
        {"b": []},
        {None: [6, 7]},
    ]:
        updates_df = make_key_value_df(
            spark, *[(key, value) for key, values in change.items() for value in values]
        )
        keyed_table.upsert(
            updates_df, touched=make_key_value_df(spark, *[(key, 0) for key in change])
        )
        expected |= change
        assert to_multiset(keyed_table.read()) == to_multiset(
            (key, value) for key, values in expected.items() for value in values
        )
        assert to_multiset(keyed_table.read_last_change()) == to_multiset(updates_df)
        assert len(keyed_table.live_commits()) <= 3


def test_replace_deletes_previous_version_only_if_application_wrote_all_files(
    spark, tmp_path
):
    def list_superseded_files() -> list[str]:
        return sorted(path.name for path in tmp_path.glob("_superseded/table/*/*.txt"))

    (tmp_path / "table").mkdir()
    (tmp_path / "table/earlier.txt").touch()
    published_table = PublishedTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    for value in (1, 2):
        published_table.replace(make_key_value_df(spark, ("a", value)))
    assert (
        list_superseded_files() == ["earlier.txt"]
        and len(list(tmp_path.rglob("*.parquet"))) == 1
    )

    (tmp_path / "table/_added.txt").touch()
    published_table.replace(make_key_value_df(spark, ("a", 3)))
    with pytest.raises(PySparkException):
        published_table.replace(
            spark.range(8).selectExpr(
                "'x' AS key", "if(id < 7, id, raise_error('stop')) AS value"
            )
        )
    assert list_superseded_files() == ["_added.txt", "earlier.txt"]
    assert spark.read.parquet(published_table.path).collect() == [("a", 3)]


def test_compaction_merges_small_commits_without_rewriting_large_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "MAX_FOLDERS", 3)
    large_df = (
        spark.range(20_000)
        .selectExpr("md5(string(id)) AS key", "id AS value")
        .union(make_key_value_df(spark, ("gone", 0)))
    )
    append_table = StoredTable(spark, tmp_path / "appended", KEY_VALUE_SCHEMA)
    keyed_table = KeyedTable(spark, tmp_path / "keyed", KEY_VALUE_SCHEMA, ["key"])
    append_table.replace(large_df)
    keyed_table.replace(large_df)
    keyed_table.upsert(
        make_key_value_df(spark), touched=make_key_value_df(spark, ("gone", 0))
    )
    for value in range(4):
        append_table.append(make_key_value_df(spark, ("new", value)))
        keyed_table.upsert(make_key_value_df(spark, ("new", value)))
    for stored_table, expected in (
        (append_table, [("gone", 0), *(("new", n) for n in range(4))]),
        (keyed_table, [("new", 3)]),
    ):
        assert (
            len(stored_table.live_commits()) <= 3
            and stored_table.live_commits()[0].number == 1
        )
        assert to_multiset(
            stored_table.read().filter("length(key) < 32")
        ) == to_multiset(expected)


def test_read_keys_prunes_other_buckets(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    keyed_table.replace(spark.range(200).selectExpr("string(id) AS key", "id AS value"))
    other_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "7" not in pq.ParquetFile(path).read()["key"].to_pylist()
    ]
    # Corrupt the other buckets' files so that reading any of them fails.
    for path in other_files:
        path.write_bytes(b"corrupt")
    assert len(other_files) == 7
    assert keyed_table.read_keys(make_key_value_df(spark, ("7", 0))).collect() == [
        ("7", 7)
    ]


def test_csv_table_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " pad ",
        "007",
        "a,b",
        '"',
        '""',
        'x"y',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "#",
        "é再",
    ]
    df = make_key_value_df(spark, *[(text, None) for text in values])
    csv_table = CsvTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    csv_table.replace(df)
    assert [row.key for row in csv_table.read().collect()] == values


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())
    with materialized(spark.range(3)) as df:
        temp_dir = df.inputFiles()[0].rsplit("/", 1)[0]
        assert shared_dir in temp_dir
        assert df.agg(F.sum("id")).first()[0] == 3
    assert Folder(spark, temp_dir).names() == []


def test_materialize_on_cluster_requires_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    # On a cluster this config is set at Spark startup. Allow the test to override it in its own session.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset(CHECKPOINT_DIR_KEY)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        materialize(session.range(3))
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )
