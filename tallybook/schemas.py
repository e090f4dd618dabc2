"""Schemas for the input and published tables.

The inputs are manually maintained spreadsheets, so every column is nullable and no key is unique. All
quantities are decimals because the status rules compare balances to exactly zero. Balances and sums use
higher precision than the recorded values they aggregate.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
NUMBER = LongType()
RECORDED_UNITS = DecimalType(10, 1)
RECORDED_GRAMS = DecimalType(10, 2)
UNITS = DecimalType(18, 1)
GRAMS = DecimalType(18, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def without(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` with the named fields dropped."""
    return StructType([field for field in schema if field.name not in names])


_MOVEMENT_SCHEMA = build_schema(
    time=TIME,
    quantity_change_unit=RECORDED_UNITS,
    quantity_change_net_weight=RECORDED_GRAMS,
    quantity_change_gross_weight=RECORDED_GRAMS,
)
_ITEM_ATTRIBUTES_SCHEMA = build_schema(
    location=TEXT,
    product_description=TEXT,
    lot_number=TEXT,
    pack_on_date=TEXT,
    unit=TEXT,
    note=TEXT,
)

INPUT_SCHEMAS = {
    "stock_log": build_schema(
        build_schema(
            inventory_id=TEXT,
            time=TIME,
            number_of_unit=RECORDED_UNITS,
            quantity_gram=RECORDED_GRAMS,
            gross_weight=RECORDED_GRAMS,
            tare_weight=RECORDED_GRAMS,
            status=TEXT,
            calculation_method=TEXT,
            internal_cansku=NUMBER,
            stage=TEXT,
        ),
        _ITEM_ATTRIBUTES_SCHEMA,
        bag_number=TEXT,
        tote_number=TEXT,
    ),
    "stock_moves": build_schema(build_schema(inventory_id=TEXT), _MOVEMENT_SCHEMA),
    "supply_log": build_schema(
        build_schema(
            nc_inventory_id=TEXT,
            time=TIME,
            number_of_unit=RECORDED_UNITS,
            quantity_gram_or_unit=RECORDED_GRAMS,
            gross_weight=RECORDED_GRAMS,
            status=TEXT,
            calculation_method=TEXT,
            ncsku=TEXT,
            category=TEXT,
            stage=TEXT,
            net_qty_per_unit=RECORDED_GRAMS,
        ),
        _ITEM_ATTRIBUTES_SCHEMA,
    ),
    "supply_moves": build_schema(
        build_schema(ncinventory_id=TEXT), _MOVEMENT_SCHEMA, stage_change=TEXT
    ),
    "shipments": build_schema(
        po_number=TEXT,
        status=TEXT,
        po_shipdate=TEXT,
        sales_stream=TEXT,
        distributor_stream=TEXT,
        customersku=TEXT,
        product_name=TEXT,
        quantity_unit=RECORDED_UNITS,
        unitpercase=RECORDED_UNITS,
        cases=RECORDED_UNITS,
        excisedfor=TEXT,
        shipto=TEXT,
    ),
    "customer_skus": build_schema(
        customersku=TEXT, productgtin=TEXT, casegtin=TEXT, case_size=ShortType()
    ),
    "forecast": build_schema(
        product_gtin=TEXT, product_name=TEXT, qty=DecimalType(8, 1)
    ),
    "product_map": build_schema(
        gtin=TEXT, cansku_labelled=NUMBER, cansku_packaged=NUMBER, cansku_bulk=NUMBER
    ),
}

# Inputs delivered as spreadsheet exports, and the columns that identify an exported record.
SHEET_NAMES = ("stock_log", "stock_moves", "supply_log", "supply_moves", "shipments")
RECORD_ID_SCHEMA = build_schema(export_id=NUMBER, row_no=NUMBER)
SHEET_ROWS_SCHEMA = build_schema(RECORD_ID_SCHEMA, sheet=TEXT, csv_text=TEXT)

# Stock withdrawal reasons. An entry applies to all of an item's movements at one timestamp; later entries override it.
MOVE_REASONS_SCHEMA = build_schema(
    entry_id=NUMBER, inventory_id=TEXT, time=TIME, reason=TEXT
)

SOURCE_SCHEMAS = {
    **INPUT_SCHEMAS,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "move_reasons": MOVE_REASONS_SCHEMA,
}

_TOTALS_SCHEMA = build_schema(
    unit_change=GRAMS,
    gross_weight_change=GRAMS,
    net_weight_sum=GRAMS,
    start_time=TIME,
    real_time=TIME,
)
_LIVE_BALANCE_SCHEMA = build_schema(
    unit_rt=UNITS,
    gross_weight_rt=GRAMS,
    net_weight_rt=GRAMS,
    real_time=TIME,
    stage_rt=TEXT,
    status_rt=TEXT,
)

# Log columns excluded from the position tables because a live column supersedes them or no report uses them.
SUPERSEDED_COLUMNS = {
    "stock": (
        "time",
        "number_of_unit",
        "quantity_gram",
        "gross_weight",
        "stage",
        "bag_number",
        "tote_number",
    ),
    "supply": ("time", "gross_weight", "status", "calculation_method"),
}

_STOCK_REPORT_SCHEMA = build_schema(
    inventory_id=TEXT,
    product_status=TEXT,
    location=TEXT,
    stage=TEXT,
    internal_cansku=NUMBER,
    product_description=TEXT,
    lot_number=TEXT,
    pack_on_date=TEXT,
    quantity_unit=UNITS,
    unit_name=TEXT,
    gross_weight=GRAMS,
    net_weight=GRAMS,
    check_time=TIME,
    note=TEXT,
)
_DETAILS_PREFIX_SCHEMA = build_schema(
    inventory_id=TEXT, location=TEXT, productgtin=TEXT, product_status=TEXT
)
_DETAILS_SUFFIX_SCHEMA = build_schema(
    select_fields(
        _STOCK_REPORT_SCHEMA,
        "stage",
        "product_description",
        "lot_number",
        "pack_on_date",
    ),
    build_schema(days_since_produced=IntegerType()),
    select_fields(
        _STOCK_REPORT_SCHEMA,
        "quantity_unit",
        "unit_name",
        "net_weight",
        "check_time",
        "note",
    ),
)
_SKU_TOTALS_SCHEMA = select_fields(
    _STOCK_REPORT_SCHEMA, "quantity_unit", "unit_name", "net_weight"
)
_OPEN_ORDERS_SCHEMA = build_schema(
    status=TEXT,
    po_shipdate=DATE,
    sales_stream=TEXT,
    distributor_stream=TEXT,
    po_number=TEXT,
    customersku=TEXT,
    product_name=TEXT,
    quantity_unit=RECORDED_UNITS,
    cra=TEXT,
    unitpercase=RECORDED_UNITS,
    cases=RECORDED_UNITS,
    receiver=TEXT,
)

PUBLISHED_SCHEMAS = {
    "stock_move_totals": build_schema(build_schema(inventory_id=TEXT), _TOTALS_SCHEMA),
    "stock_position": build_schema(
        without(INPUT_SCHEMAS["stock_log"], *SUPERSEDED_COLUMNS["stock"]),
        _LIVE_BALANCE_SCHEMA,
    ),
    "stock_report": _STOCK_REPORT_SCHEMA,
    "stock_errors": without(
        _STOCK_REPORT_SCHEMA, "internal_cansku", "gross_weight", "note"
    ),
    "labelled_details": build_schema(_DETAILS_PREFIX_SCHEMA, _DETAILS_SUFFIX_SCHEMA),
    "labelled_summary": build_schema(
        build_schema(cansku_labelled=NUMBER, product_description=TEXT),
        _SKU_TOTALS_SCHEMA,
    ),
    "packaged_details": build_schema(_DETAILS_PREFIX_SCHEMA, _DETAILS_SUFFIX_SCHEMA),
    "packaged_summary": build_schema(
        build_schema(cansku_packaged=NUMBER, product_description=TEXT),
        _SKU_TOTALS_SCHEMA,
    ),
    "bulk_details": build_schema(
        _DETAILS_PREFIX_SCHEMA, build_schema(cansku_bulk=TEXT), _DETAILS_SUFFIX_SCHEMA
    ),
    "bulk_summary": build_schema(
        build_schema(cansku_bulk=TEXT, product_description=TEXT, stage=TEXT),
        _SKU_TOTALS_SCHEMA,
    ),
    "supply_move_totals": build_schema(
        build_schema(ncinventory_id=TEXT), _TOTALS_SCHEMA, stage_change=TEXT
    ),
    "supply_position": build_schema(
        without(INPUT_SCHEMAS["supply_log"], *SUPERSEDED_COLUMNS["supply"]),
        _LIVE_BALANCE_SCHEMA,
    ),
    "supply_report": build_schema(
        build_schema(ncinventory_id=TEXT),
        without(_STOCK_REPORT_SCHEMA, "inventory_id", "internal_cansku"),
    ),
    "supply_summary": build_schema(
        ncsku=TEXT,
        location=TEXT,
        stage=TEXT,
        category=TEXT,
        product_description=TEXT,
        number_of_unit=UNITS,
        unit=TEXT,
        avg_netqty_per_unit=RECORDED_GRAMS,
        quantity_gram_or_unit=GRAMS,
    ),
    "open_orders": _OPEN_ORDERS_SCHEMA,
    "order_summary": build_schema(
        earliest_shipdate=DATE,
        latest_shipdate=DATE,
        productgtin=TEXT,
        casegtin=TEXT,
        product_name=TEXT,
        quantity_unit=UNITS,
        case_size=ShortType(),
        cases=UNITS,
    ),
    "order_details": without(
        _OPEN_ORDERS_SCHEMA, "sales_stream", "distributor_stream", "customersku"
    ),
    "demand_vs_stock": build_schema(
        productgtin=TEXT,
        product_name=TEXT,
        po_qty_unit=UNITS,
        threshold_qty_unit=UNITS,
        netweight_per_unit=UNITS,
        inventory_labelled_unit=UNITS,
        inventory_packaged_unit=UNITS,
        inventory_bulk_unit=UNITS,
        inventory_bulk_netweight=UNITS,
    ),
}
