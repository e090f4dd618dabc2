"""Validate and parse delivered spreadsheet records, and merge them into the input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    get,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from tallybook.functions.cells import is_malformed, parse_cell, split_record
from tallybook.functions.columns import prevent_inlining
from tallybook.functions.text import fold
from tallybook.operators.ledger import ITEM_KEY, STOCK, Ledger, with_item_key
from tallybook.scale.joins import lookup
from tallybook.schemas import (
    INPUT_SCHEMAS,
    RECORD_ID_SCHEMA,
    SHEET_ROWS_SCHEMA,
    SHEET_NAMES,
    TEXT,
    TIME,
    build_schema,
)
from tallybook.session import materialize

SKIPPED, LOADED, REJECTED = OUTCOMES = ("skipped", "loaded", "rejected")
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

HEADER_ROW = 1
QUARANTINE_SCHEMA = build_schema(SHEET_ROWS_SCHEMA, reason=TEXT, column_name=TEXT)


def get_loaded_schema(sheet: str) -> StructType:
    """Return the schema of a sheet's loaded records: the record ID columns plus its typed input columns."""
    return build_schema(RECORD_ID_SCHEMA, INPUT_SCHEMAS[sheet])


def _describe_sheet_columns(describe_field: Callable[[StructField], str]) -> Column:
    """Return an array describing each field in the record's sheet schema, or null for an unknown sheet."""
    arrays = {
        sheet: ", ".join(f"'{describe_field(field)}'" for field in INPUT_SCHEMAS[sheet])
        for sheet in SHEET_NAMES
    }
    when_clauses = " ".join(
        f"WHEN '{sheet}' THEN array({array})" for sheet, array in arrays.items()
    )
    return expr(f"CASE sheet {when_clauses} END")


def _is_invalid_cell(cell: Column, kind_name: Column) -> Column:
    data_types = {
        field.dataType for sheet in SHEET_NAMES for field in INPUT_SCHEMAS[sheet]
    } - {TEXT}
    is_invalid = when(kind_name == TEXT.simpleString(), False)
    for data_type in sorted(data_types, key=str):
        is_invalid = is_invalid.when(
            kind_name == data_type.simpleString(), is_malformed(cell, data_type)
        )
    return is_invalid


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, split them into ``cells`` and add a validation ``outcome``.

    Headers and blank records are skipped. A record is rejected with a ``reason`` if its sheet is unknown,
    it does not split into the expected number of cells, or a number or timestamp fails to parse.
    ``column_name`` identifies the first invalid cell. The whole record is rejected because loading that
    cell as null would silently change a balance.
    """
    column_names = _describe_sheet_columns(lambda field: field.name)
    type_names = _describe_sheet_columns(lambda field: field.dataType.simpleString())
    invalid_index = (col("_first_bad") - 1).cast("int")
    has_expected_size = array_size("cells") == array_size(type_names)
    is_skipped = (
        (col("row_no") == HEADER_ROW)
        | isnull("csv_text")
        | col("csv_text").rlike(r"\A[, ]*+\z")
    )
    reason = (
        when(is_skipped, None)
        .when(type_names.isNull(), "unknown_sheet")
        .when(isnull("_first_bad"), "bad_shape")
        .when(get(type_names, invalid_index) == TIME.simpleString(), "bad_time")
        .when(invalid_index >= 0, "bad_number")
    )
    outcome = (
        when(is_skipped, SKIPPED)
        .when(col("_first_bad") == 0, LOADED)
        .otherwise(REJECTED)
    )
    first_invalid_position = when(
        has_expected_size,
        array_position(zip_with("cells", type_names, _is_invalid_cell), True),
    )
    return (
        records.select(*SHEET_ROWS_SCHEMA.names)
        .distinct()
        .withColumn("cells", prevent_inlining(split_record(col("csv_text"))))
        .withColumn("_first_bad", prevent_inlining(first_invalid_position))
        .withColumns(
            {
                "outcome": outcome,
                "reason": reason,
                "column_name": get(column_names, invalid_index),
            }
        )
        .drop("_first_bad")
    )


def parse_valid_records(validated_records: DataFrame, sheet: str) -> DataFrame:
    """Parse one sheet's valid records into the schema of its target table."""
    typed_columns = [
        parse_cell(get("cells", index), field.dataType).alias(field.name)
        for index, field in enumerate(INPUT_SCHEMAS[sheet])
    ]
    should_load = (col("sheet") == sheet) & (col("outcome") == LOADED)
    return validated_records.filter(should_load).select(
        *RECORD_ID_SCHEMA.names, *typed_columns
    )


def get_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and rejection reason."""
    return validated_records.filter(col("outcome") == REJECTED).select(
        *QUARANTINE_SCHEMA.names
    )


def _get_latest_records(
    df: DataFrame, keys: list[str], columns: list[str], *order_by: str
) -> DataFrame:
    """Return the latest ``record`` per key according to ``order_by``, breaking ties by record ID."""
    latest_record = max_by(struct(*columns), struct(*order_by, *RECORD_ID_SCHEMA.names))
    return materialize(
        df.dropna(subset=[*keys, *order_by])
        .groupBy(*keys)
        .agg(latest_record.alias("record"))
    )


def _merged(unchanged: DataFrame, upserts: DataFrame, columns: list[str]) -> DataFrame:
    action = when(col("is_stored"), UPDATED).otherwise(INSERTED).alias("action")
    return unchanged.select(*columns, lit(KEPT).alias("action")).unionByName(
        upserts.select("record.*", action)
    )


def merge_counts(
    log: DataFrame, delivered: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Upsert delivered counts into a log, adding the ``action`` taken for each row.

    An item's latest delivered count replaces all of its existing rows, unless one of them is newer.
    Counts without an ID or a timestamp are dropped. The merge is idempotent. The log is only joined to
    the delivered keys, so a small delivery does not shuffle it.
    """
    columns = INPUT_SCHEMAS[ledger.log].names
    existing = with_item_key(log, ledger.log_id)
    latest = _get_latest_records(
        with_item_key(delivered, ledger.log_id), [ITEM_KEY], columns, "time"
    )
    matched_keys = (
        lookup(existing, latest.select(ITEM_KEY), ITEM_KEY, how="semi")
        .groupBy(ITEM_KEY)
        .agg(F.max("time").alias("stored_time"), lit(True).alias("is_stored"))
    )
    is_stale = col("stored_time") > col("record.time")
    upserts = latest.join(matched_keys, ITEM_KEY, "left").filter(
        ~is_stale.eqNullSafe(True)
    )
    return _merged(
        lookup(existing, upserts.select(ITEM_KEY), ITEM_KEY, how="anti"),
        upserts,
        columns,
    )


def merge_order_lines(shipments: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered order lines into the shipment plan, adding the ``action`` taken for each row.

    The merge key is the PO number and customer SKU. The last delivered line for a key replaces all of its
    existing lines. Delivered lines missing either key column are dropped. The merge is idempotent.
    """
    key_exprs = {"order_key": fold("po_number"), "sku_key": fold("customersku")}
    columns = INPUT_SCHEMAS["shipments"].names
    keys = list(key_exprs)
    existing = shipments.withColumns(key_exprs)
    latest = _get_latest_records(delivered.withColumns(key_exprs), keys, columns)
    matched, unchanged = (
        lookup(existing, latest.select(*keys), *keys, how=how)
        for how in ("semi", "anti")
    )
    matched_keys = matched.select(*keys, lit(True).alias("is_stored")).distinct()
    return _merged(unchanged, latest.join(matched_keys, keys, "left"), columns)
