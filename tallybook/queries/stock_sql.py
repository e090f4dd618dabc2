"""DuckDB SQL implementations of the stock reports, plus fragments shared with the other SQL modules."""

from tallybook.queries.defaults import REPORT_DATE


def greatest_text(column: str) -> str:
    """Build a case-insensitive max aggregate that breaks ties by case-sensitive order."""
    return f"first({column} ORDER BY lower({column}) DESC NULLS LAST, {column} DESC)"


def pack_date(column: str = "pack_on_date") -> str:
    """Build an expression that parses ``yyyy-M-d`` or ``yyyy/M/d`` dates and yields null for invalid values."""
    date_pattern = r"\d{4}(-\d\d?-|/\d\d?/)\d\d?"
    return f"""CASE WHEN regexp_full_match({column}, '{date_pattern}') AND NOT starts_with({column}, '0000')
        THEN try_cast(replace({column}, '/', '-') AS DATE) END"""


def net_weight(net: str, gross: str) -> str:
    """Build an expression for a stock count's net weight after applying the summed ``net`` or ``gross`` deltas."""
    return f"""(CASE lower(calculation_method)
        WHEN 'net' THEN quantity_gram + {net}
        WHEN 'gross' THEN CASE WHEN quantity_gram + {gross} + tare_weight = 0 THEN 0
                               WHEN quantity_gram + {gross} >= 0 THEN quantity_gram + {gross} END
    END)::DECIMAL(18,2)"""


def build_move_totals_sql(log: str = "stock_log", moves: str = "stock_moves") -> str:
    """Build a query that joins each stock movement to every earlier count of its item and sums per item."""
    return f"""
    SELECT lower(m.inventory_id) AS inventory_id,
           sum(quantity_change_unit)::DECIMAL(18,2) AS unit_change,
           sum(quantity_change_gross_weight)::DECIMAL(18,2) AS gross_weight_change,
           sum(quantity_change_net_weight)::DECIMAL(18,2) AS net_weight_sum,
           min(c.time) AS start_time, max(m.time) AS real_time
    FROM {moves} m JOIN {log} c ON lower(m.inventory_id) = lower(c.inventory_id) AND c.time < m.time
    GROUP BY 1"""


def classify_stock(log: str = "stock_log", moves: str = "stock_moves") -> str:
    """Build a query that adds movement totals, balances and a derived status to each open log row."""
    return f"""
    SELECT *, coalesce(CASE lower(status)
        WHEN 'active' THEN CASE
            WHEN unit_rt >= 0 AND net_weight_rt > 0 THEN 'in-vault'
            WHEN unit_rt = 0 AND (lower(calculation_method) = 'net' AND net_weight_rt = 0
                               OR lower(calculation_method) = 'gross' AND gross_weight_rt = 0)
            THEN 'outside-vault' END
        WHEN 'outsidelp' THEN CASE WHEN lower(calculation_method) = 'net' THEN CASE
            WHEN net_weight_rt > 0 THEN 'outside-LP available'
            WHEN net_weight_rt = 0 THEN 'outside-LP depleted'
            WHEN net_weight_rt < 0 THEN 'outside-LP error' END END
        END, 'error_unit/weight') AS status_rt
    FROM (
        SELECT c.*, unit_change, gross_weight_change, net_weight_sum, t.real_time AS last_move_time,
               (number_of_unit + coalesce(unit_change, 0))::DECIMAL(18,1) AS unit_rt,
               (gross_weight + coalesce(gross_weight_change, 0))::DECIMAL(18,2) AS gross_weight_rt,
               {net_weight("coalesce(net_weight_sum, 0)", "coalesce(gross_weight_change, 0)")} AS net_weight_rt,
               if(t.real_time > c.time, t.real_time, c.time) AS real_time, stage AS stage_rt
        FROM {log} c LEFT JOIN ({build_move_totals_sql(log, moves)}) t ON lower(c.inventory_id) = t.inventory_id
        WHERE lower(status) IS DISTINCT FROM 'closed')"""


def flag_future_pack_date(items_sql: str, day=REPORT_DATE) -> str:
    """Build a query that flags classified in-vault items with a pack date after ``day``."""
    return f"""
    SELECT * REPLACE (if(status_rt = 'in-vault' AND {pack_date()} > DATE '{day}', 'error_POD', status_rt)
                      AS status_rt)
    FROM ({items_sql})"""


def drop_stale_empty(items_sql: str, day=REPORT_DATE) -> str:
    """Build a query that filters out classified items that are empty and idle for more than 31 days."""
    return f"FROM ({items_sql}) WHERE (status_rt = 'outside-vault' AND real_time < DATE '{day}' - 31) IS NOT TRUE"


def live_stock(
    log: str = "stock_log", moves: str = "stock_moves", day=REPORT_DATE
) -> str:
    """Build the stock position query, including all log columns."""
    return drop_stale_empty(flag_future_pack_date(classify_stock(log, moves), day), day)


POSITION_COLUMNS = """inventory_id, tare_weight, status, calculation_method, internal_cansku, location,
    product_description, lot_number, pack_on_date, unit, note,
    unit_rt, gross_weight_rt, net_weight_rt, real_time, stage_rt, status_rt"""

# Unpivot each product map row into one row per tier.
TIER_SKUS = """
SELECT gtin, unnest(['labelled', 'packaged', 'bulk']) AS tier,
       unnest([cansku_labelled, cansku_packaged, cansku_bulk]) AS internal_cansku
FROM product_map"""

STOCK_MOVE_TOTALS = build_move_totals_sql()
LIVE_STOCK = live_stock()
IN_VAULT = f"FROM ({LIVE_STOCK}) WHERE status_rt = 'in-vault'"
STOCK_POSITION = f"SELECT {POSITION_COLUMNS} FROM ({LIVE_STOCK})"

STOCK_REPORT = f"""
SELECT inventory_id, status_rt AS product_status, location, stage, internal_cansku, product_description,
       lot_number, pack_on_date, unit_rt AS quantity_unit, unit AS unit_name, gross_weight_rt AS gross_weight,
       net_weight_rt AS net_weight, real_time AS check_time, note
FROM ({LIVE_STOCK})"""

STOCK_ERRORS = f"""
SELECT * EXCLUDE (internal_cansku, gross_weight, note) FROM ({STOCK_REPORT})
WHERE product_status IN ('error_unit/weight', 'error_POD')"""


def _details(tier: str, sku: str = "", age: str = "NULL") -> str:
    return f"""
    SELECT inventory_id, location, gtin AS productgtin, product_status, {sku} stage, product_description,
           lot_number, pack_on_date, ({age})::INTEGER AS days_since_produced,
           quantity_unit, unit_name, net_weight, check_time, note
    FROM ({STOCK_REPORT}) JOIN product_map ON internal_cansku = cansku_{tier}"""


def _build_in_vault_summary_sql(tier: str) -> str:
    return f"""
    SELECT cansku_{tier}, {greatest_text("product_description")} AS product_description,
           sum(quantity_unit)::DECIMAL(18,1) AS quantity_unit, {greatest_text("unit_name")} AS unit_name,
           sum(net_weight)::DECIMAL(18,2) AS net_weight
    FROM ({STOCK_REPORT}) JOIN product_map ON internal_cansku = cansku_{tier}
    WHERE product_status = 'in-vault' GROUP BY 1"""


LABELLED_DETAILS = _details("labelled", age=f"DATE '{REPORT_DATE}' - {pack_date()}")
PACKAGED_DETAILS = _details("packaged")
BULK_DETAILS = _details("bulk", sku="cansku_bulk::VARCHAR AS cansku_bulk,")
LABELLED_SUMMARY = _build_in_vault_summary_sql("labelled")
PACKAGED_SUMMARY = _build_in_vault_summary_sql("packaged")

BULK_SUMMARY = f"""
SELECT cansku_bulk, {greatest_text("product_description")} AS product_description,
       {greatest_text("stage")} AS stage, sum(quantity_unit)::DECIMAL(18,1) AS quantity_unit,
       {greatest_text("unit_name")} AS unit_name, sum(net_weight)::DECIMAL(18,2) AS net_weight
FROM ({BULK_DETAILS}) GROUP BY 1"""
