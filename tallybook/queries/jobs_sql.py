"""The batch job results in plain DuckDB SQL."""

from pyspark.sql.types import DataType, DecimalType

from tallybook.queries import demand_sql, stock_sql, supplies_sql
from tallybook.queries.defaults import REPORT_DATE, YEAR_END, YEAR_START
from tallybook.queries.history_sql import LATEST_COUNTS
from tallybook.schemas import INPUT_SCHEMAS, PUBLISHED_SCHEMAS, SHEET_NAMES, TEXT, TIME

_TIER_REPORTS = {
    "labelled_details": stock_sql.LABELLED_DETAILS,
    "labelled_summary": stock_sql.LABELLED_SUMMARY,
    "packaged_details": stock_sql.PACKAGED_DETAILS,
    "packaged_summary": stock_sql.PACKAGED_SUMMARY,
    "bulk_details": stock_sql.BULK_DETAILS,
    "bulk_summary": stock_sql.BULK_SUMMARY,
}
_PLANNED_STOCK = (
    "list_sum([inventory_labelled_unit, inventory_packaged_unit, inventory_bulk_unit])"
)


def _build_control_totals_sql(
    measure_alias: str, *tables: tuple[str, str, str, str]
) -> str:
    """Build SQL for one row of control totals per table, given its name, query and two expressions to sum."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({unit_expr}), 0)::DECIMAL(18,2) AS unit_total,
               coalesce(sum({measure_expr}), 0)::DECIMAL(18,2) AS {measure_alias}
        FROM ({sql})""" for name, sql, unit_expr, measure_expr in tables)


STOCK_REFRESH = _build_control_totals_sql(
    "net_total",
    ("stock_move_totals", stock_sql.STOCK_MOVE_TOTALS, "unit_change", "net_weight_sum"),
    ("stock_position", stock_sql.STOCK_POSITION, "unit_rt", "net_weight_rt"),
    ("stock_report", stock_sql.STOCK_REPORT, "quantity_unit", "net_weight"),
    ("stock_errors", stock_sql.STOCK_ERRORS, "quantity_unit", "net_weight"),
    *[
        (name, sql, "quantity_unit", "net_weight")
        for name, sql in _TIER_REPORTS.items()
    ],
)
SUPPLY_REFRESH = _build_control_totals_sql(
    "net_total",
    (
        "supply_move_totals",
        supplies_sql.SUPPLY_MOVE_TOTALS,
        "unit_change",
        "net_weight_sum",
    ),
    ("supply_position", supplies_sql.SUPPLY_POSITION, "unit_rt", "net_weight_rt"),
    ("supply_report", supplies_sql.SUPPLY_REPORT, "quantity_unit", "net_weight"),
    (
        "supply_summary",
        supplies_sql.SUPPLY_SUMMARY,
        "number_of_unit",
        "quantity_gram_or_unit",
    ),
)
DEMAND_REFRESH = _build_control_totals_sql(
    "stock_unit_total",
    ("open_orders", demand_sql.OPEN_ORDERS, "quantity_unit", "0"),
    ("order_summary", demand_sql.ORDER_SUMMARY, "quantity_unit", "0"),
    ("order_details", demand_sql.ORDER_DETAILS, "quantity_unit", "0"),
    ("demand_vs_stock", demand_sql.DEMAND_VS_STOCK, "po_qty_unit", _PLANNED_STOCK),
)
REFRESH_ALL = " UNION ALL ".join(
    f"SELECT '{job}' AS job, table_name, row_count, unit_total FROM ({sql})"
    for job, sql in (
        ("stock", STOCK_REFRESH),
        ("supply", SUPPLY_REFRESH),
        ("demand", DEMAND_REFRESH),
    )
)
REPLACE_PUBLISHED_TABLES = f"""
SELECT now.job, table_name, previous.row_count AS previous_rows, now.row_count, now.unit_total,
       now.row_count AS stored_rows
FROM ({REFRESH_ALL}) now JOIN ({REFRESH_ALL.replace(str(REPORT_DATE), str(YEAR_END))}) previous USING (table_name)"""


def _concat_text_columns(report: str) -> str:
    return f"concat({', '.join(field.name for field in PUBLISHED_SCHEMAS[report] if field.dataType == TEXT)})"


EXPORT_STOCK_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report_name, count(*) AS row_count,
           coalesce(sum(quantity_unit), 0)::DECIMAL(18,1) AS unit_total,
           coalesce(sum(net_weight), 0)::DECIMAL(18,2) AS net_total,
           coalesce(sum(length({_concat_text_columns(name)})), 0)::BIGINT AS text_length
    FROM ({sql})"""
    for name, sql in {"stock_report": stock_sql.STOCK_REPORT, **_TIER_REPORTS}.items()
)

_CSV_CELL_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_RECORDS = f"""
SELECT *, row_no = 1 OR regexp_full_match(coalesce(csv_text, ''), '[, ]*') AS skipped,
       CASE WHEN regexp_full_match(csv_text, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*') THEN [
           if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
           FOR cell IN regexp_extract_all(',' || csv_text, ',{_CSV_CELL_PATTERN}', 1)
       ] END AS cells
FROM (SELECT DISTINCT * FROM sheet_rows)"""


def _cast_cell(index: int, data_type: DataType) -> str:
    if data_type == TEXT:
        return f"nullif(cells[{index}], '')"
    cell = f"trim(cells[{index}], ' ')"
    if data_type == TIME:
        date_expr = stock_sql.pack_date(f"split_part({cell}, ' ', 1)")
        time_expr = (
            f"coalesce(try_cast(split_part({cell}, ' ', 2) AS TIME), TIME '0:00')"
        )
        pattern = r"[^ ]+( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
        return f"if(regexp_full_match({cell}, '{pattern}'), {date_expr} + {time_expr}, NULL)"
    pattern = r"[+-]?\d+(\.\d+)?" if isinstance(data_type, DecimalType) else r"[+-]?\d+"
    return f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS {data_type.simpleString()}), NULL)"


def _build_validation_sql(sheet: str) -> str:
    """Build SQL that validates a known sheet's non-skipped records and adds a rejection reason (null if valid)."""
    checks = " ".join(
        f"WHEN trim(cells[{index}], ' ') <> '' AND {_cast_cell(index, field.dataType)} IS NULL THEN '{field.name}'"
        for index, field in enumerate(INPUT_SCHEMAS[sheet], 1)
        if field.dataType != TEXT
    )
    return f"""
    SELECT *, (len(cells) = {len(INPUT_SCHEMAS[sheet])}) IS TRUE AS fits, if(fits, CASE {checks} END, NULL) AS column_name,
           CASE WHEN NOT fits THEN 'bad_shape' WHEN column_name = 'time' THEN 'bad_time'
                WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
    FROM ({_RECORDS}) WHERE sheet = '{sheet}' AND NOT skipped"""


def loaded(sheet: str) -> str:
    """Build SQL that selects a sheet's valid records and casts them to its schema."""
    columns = [
        f"{_cast_cell(index, field.dataType)} AS {field.name}"
        for index, field in enumerate(INPUT_SCHEMAS[sheet], 1)
    ]
    return f"SELECT export_id, row_no, sheet, {', '.join(columns)} FROM ({_build_validation_sql(sheet)}) WHERE reason IS NULL"


SHEET_REJECTS = f"""
SELECT export_id, row_no, sheet, csv_text, reason, column_name FROM (
    {" UNION ALL BY NAME ".join(map(_build_validation_sql, SHEET_NAMES))}
    UNION ALL BY NAME
    SELECT *, 'unknown_sheet' AS reason FROM ({_RECORDS}) WHERE sheet NOT IN {SHEET_NAMES} AND NOT skipped
) WHERE reason IS NOT NULL"""

EXPORT_ACCOUNTS = f"""
SELECT export_id, sheet, count(*) FILTER (skipped) AS skipped,
       count(*) FILTER (NOT skipped AND reason IS NULL) AS loaded, count(reason) AS rejected
FROM ({_RECORDS}) LEFT JOIN ({SHEET_REJECTS}) USING (export_id, row_no, sheet) GROUP BY 1, 2"""

LOAD_MOVEMENT_SHEETS = f"""
SELECT *, NULL::VARCHAR AS stage_change FROM ({loaded("stock_moves")}) UNION ALL {loaded("supply_moves")}"""


def _merged(sheet: str, merge_keys: list[str], timed: bool) -> str:
    join_condition = " AND ".join(
        f"lower(s.{key}) = lower(d.{key})" for key in merge_keys
    )
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL"
        for name in (merge_keys + ["time"] if timed else merge_keys)
    )
    stale_condition = (
        f"EXISTS (FROM {sheet} s WHERE {join_condition} AND s.time > d.time)"
        if timed
        else "false"
    )
    return f"""
    WITH winners AS (
        SELECT * EXCLUDE (export_id, row_no, sheet) FROM (
            FROM ({loaded(sheet)}) WHERE {not_null_condition}
            QUALIFY row_number() OVER (PARTITION BY {", ".join(f"lower({key})" for key in merge_keys)}
                                       ORDER BY {"time DESC," if timed else ""} export_id DESC, row_no DESC) = 1
        ) d WHERE NOT {stale_condition}
    )
    SELECT *, 'kept' AS action FROM {sheet} s WHERE NOT EXISTS (FROM winners d WHERE {join_condition})
    UNION ALL
    SELECT *, if(EXISTS (FROM {sheet} s WHERE {join_condition}), 'updated', 'inserted') FROM winners d"""


def _build_append_sql(sheet: str) -> str:
    return f"FROM {sheet} UNION ALL SELECT * EXCLUDE (export_id, row_no, sheet) FROM ({loaded(sheet)})"


UPSERT_STOCK_COUNTS = _merged("stock_log", ["inventory_id"], timed=True)
UPSERT_ORDER_LINES = _merged("shipments", ["po_number", "customersku"], timed=False)
INCREMENTAL_STOCK_TOTALS = stock_sql.build_move_totals_sql(
    f"({UPSERT_STOCK_COUNTS})", f"({_build_append_sql('stock_moves')})"
)

_UPDATED_INPUTS = {
    "stock_log": UPSERT_STOCK_COUNTS,
    "stock_moves": _build_append_sql("stock_moves"),
    "supply_log": _merged("supply_log", ["nc_inventory_id"], timed=True),
    "supply_moves": _build_append_sql("supply_moves"),
    "shipments": UPSERT_ORDER_LINES,
}
REFRESH_FROM_SHEETS = f"""
WITH {", ".join(f"updated_{name} AS MATERIALIZED ({sql})" for name, sql in _UPDATED_INPUTS.items())}
FROM (WITH {", ".join(f"{name} AS (FROM updated_{name})" for name in _UPDATED_INPUTS)} {REFRESH_ALL})"""

CLEAN_SHIP_DATES = (
    f"SELECT * REPLACE ({demand_sql.WELL_SHAPED_DATE} AS po_shipdate) FROM shipments"
)

CLOSE_STOCK_PERIOD = f"""
SELECT c.inventory_id, coalesce(max(m.time), c.time) AS time, status,
       (number_of_unit + coalesce(sum(quantity_change_unit), 0))::DECIMAL(18,1) AS number_of_unit,
       (quantity_gram + coalesce(sum(if(lower(calculation_method) = 'gross', quantity_change_gross_weight,
                                        quantity_change_net_weight)), 0))::DECIMAL(18,2) AS quantity_gram,
       (gross_weight + coalesce(sum(quantity_change_gross_weight), 0))::DECIMAL(18,2) AS gross_weight,
       count(m.time) AS folded_moves
FROM ({LATEST_COUNTS}) c LEFT JOIN stock_moves m
ON lower(m.inventory_id) = c.inventory_id AND m.time > c.time AND m.time < DATE '{YEAR_START}'
GROUP BY c.inventory_id, c.time, status, number_of_unit, quantity_gram, gross_weight"""
