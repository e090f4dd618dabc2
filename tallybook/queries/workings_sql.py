"""Intermediate steps of the published tables, in plain DuckDB SQL."""

from tallybook.queries import stock_sql
from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.supplies_sql import LIVE_SUPPLIES

_CLASSIFIED = stock_sql.classify_stock()

STOCK_LOG = "SELECT * FROM stock_log"
OPEN_ITEMS = "SELECT * FROM stock_log WHERE lower(status) IS DISTINCT FROM 'closed'"

MOVES_AFTER_OPENING = """
SELECT * EXCLUDE (entry) FROM (
    SELECT m.*, count(*) AS earlier_counts, min(c.time) AS start_time
    FROM (SELECT row_number() OVER () AS entry, * FROM stock_moves) m
    JOIN stock_log c ON lower(m.inventory_id) = lower(c.inventory_id) AND c.time < m.time GROUP BY ALL)"""

ATTACH_TOTALS = f"""
SELECT * EXCLUDE (unit_rt, gross_weight_rt, net_weight_rt, real_time, stage_rt, status_rt) FROM ({_CLASSIFIED})"""

UNIT_GROSS_BALANCE = f"""
SELECT inventory_id, number_of_unit, unit_change, unit_rt, gross_weight, gross_weight_change, gross_weight_rt
FROM ({_CLASSIFIED})"""

STOCK_NET_WEIGHT = f"""
SELECT inventory_id, calculation_method, quantity_gram, tare_weight, net_weight_sum, gross_weight_change,
       net_weight_rt
FROM ({_CLASSIFIED})"""

SUPPLY_NET_QUANTITY = f"""
SELECT nc_inventory_id, calculation_method, quantity_gram_or_unit, net_weight_sum, gross_weight_change,
       net_weight_rt
FROM ({LIVE_SUPPLIES})"""

LAST_ACTIVITY = f"SELECT inventory_id, time, last_move_time, real_time, stage_rt FROM ({_CLASSIFIED})"

STOCK_STATUS = f"""
SELECT inventory_id, status, calculation_method, unit_rt, gross_weight_rt, net_weight_rt, pack_on_date,
       real_time, status_rt
FROM ({_CLASSIFIED})"""

SUPPLY_STATUS = f"""
SELECT nc_inventory_id, status, gross_weight_rt, net_weight_rt, status_rt FROM ({LIVE_SUPPLIES})"""

FLAG_FUTURE_PACK_DATE = stock_sql.flag_future_pack_date(STOCK_STATUS)
DROP_STALE_EMPTY = stock_sql.drop_stale_empty(STOCK_STATUS)
POSITION_COLUMNS = f"SELECT {stock_sql.POSITION_COLUMNS} FROM ({_CLASSIFIED})"

PRODUCT_AGE = f"""
SELECT inventory_id, pack_on_date, (DATE '{REPORT_DATE}' - {stock_sql.pack_date()})::INTEGER AS days_since_produced
FROM ({stock_sql.LIVE_STOCK})"""
