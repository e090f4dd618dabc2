"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.schemas import SOURCE_SCHEMAS

TODAY = date(2025, 3, 1)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table for input ``name``. Timestamps may be strings and decimals floats; omitted columns are null."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    typed_rows = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``input_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison. Doubles are rounded to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def count(inventory_id, time="2025-01-01 08:00", **changes) -> dict:
    """Build a stock count row. Defaults to 10 active, discrete units with 35 g net weight and 5 g tare."""
    quantities = {
        "number_of_unit": 10,
        "quantity_gram": 35,
        "gross_weight": 40,
        "tare_weight": 5,
    }
    attributes = {"status": "Active", "calculation_method": "net"}
    return {
        "inventory_id": inventory_id,
        "time": time,
        **quantities,
        **attributes,
        **changes,
    }


def make_move(
    inventory_id, units=None, net=None, gross=None, time="2025-02-10 12:00"
) -> dict:
    """Build a stock movement row."""
    return {
        "inventory_id": inventory_id,
        "time": time,
        "quantity_change_unit": units,
        "quantity_change_net_weight": net,
        "quantity_change_gross_weight": gross,
    }


def line(customersku, units, **changes) -> dict:
    """Build an open order line."""
    return {
        "status": "not started",
        "customersku": customersku,
        "quantity_unit": units,
        **changes,
    }


def make_export_records(sheet: str, *csv_lines, export_id: int = 1) -> list[dict]:
    """Build the records of a sheet export, starting with a header row."""
    return [
        {"export_id": export_id, "row_no": row_no, "sheet": sheet, "csv_text": text}
        for row_no, text in enumerate(("header", *csv_lines), 1)
    ]
