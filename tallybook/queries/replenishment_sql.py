"""DuckDB SQL implementations of the replenishment reports."""

from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.history_sql import (
    LATEST_STOCK,
    PHYSICAL_ENTRIES,
    SKU_CLASSES,
    periods,
)
from tallybook.queries.stock_sql import pack_date
from tallybook.queries.supplies_sql import LIVE_SUPPLIES
from tallybook.schemas import INPUT_SCHEMAS

_TODAY = f"DATE '{REPORT_DATE}'"
_IS_LABELLED = "internal_cansku IN (SELECT cansku_labelled FROM product_map)"

STOCK_TURNOVER = f"""
WITH card AS (
    SELECT *, lag(coalesce(net_balance, 0)) OVER (PARTITION BY inventory_id ORDER BY time, step)
              - coalesce(net_balance, 0) AS fall
    FROM ({PHYSICAL_ENTRIES}) QUALIFY site = 'on-site'
), {periods("internal_cansku", "month")},
held AS (
    SELECT internal_cansku, sum(net_balance) AS balances,
           sum(net_balance) FILTER (period = {_TODAY} - INTERVAL 1 month) AS latest
    FROM closing WHERE period >= {_TODAY} - INTERVAL 12 month GROUP BY 1
), used AS (
    SELECT internal_cansku,
           coalesce(sum(fall) FILTER (NOT is_count AND fall > 0 AND time >= {_TODAY} - INTERVAL 12 month), 0) AS used
    FROM card WHERE internal_cansku IS NOT NULL GROUP BY 1
)
SELECT coalesce(tier, 'unclassified') AS inventory_class, internal_cansku, used::DECIMAL(18,2) AS withdrawn_net,
       (coalesce(balances, 0) / 12)::DECIMAL(28,6)::DECIMAL(18,2) AS average_net,
       coalesce(latest, 0)::DECIMAL(18,2) AS closing_net, if(average_net > 0, used / average_net, NULL) AS turns,
       CASE WHEN sum(used) OVER ranked - used < 0.80 * sum(used) OVER (PARTITION BY tier) THEN 'A'
            WHEN sum(used) OVER ranked - used < 0.95 * sum(used) OVER (PARTITION BY tier) THEN 'B'
            ELSE 'C' END AS abc_class
FROM used LEFT JOIN held USING (internal_cansku) LEFT JOIN ({SKU_CLASSES}) USING (internal_cansku)
WINDOW ranked AS (PARTITION BY tier ORDER BY used DESC, internal_cansku)"""

STOCKOUT_PERIODS = f"""
WITH card AS (FROM ({PHYSICAL_ENTRIES}) WHERE {_IS_LABELLED}), {periods("internal_cansku", "day")},
empty_days AS (
    SELECT *, period - (row_number() OVER (PARTITION BY internal_cansku ORDER BY period))::INT AS run
    FROM (FROM periods EXCEPT SELECT internal_cansku, period FROM closing WHERE unit_balance > 0 AND site = 'on-site')
)
SELECT internal_cansku AS cansku_labelled, min(period) AS out_from, nullif(max(period) + 1, {_TODAY}) AS restocked_on,
       count(*)::INT AS days_out
FROM empty_days GROUP BY internal_cansku, run"""


def _build_daily_usage_sql(
    ledger: str, log_id_col: str, move_id_col: str, sku_expr: str
) -> str:
    return f"""
    SELECT sku, time::DATE AS day, -sum(quantity_change_unit) AS used
    FROM {ledger}_moves JOIN (
        SELECT lower({log_id_col}) AS item, first({sku_expr} ORDER BY time DESC NULLS LAST, {sku_expr} DESC NULLS LAST) AS sku
        FROM {ledger}_log GROUP BY 1
    ) ON lower({move_id_col}) = item
    WHERE quantity_change_unit < 0 AND time >= {_TODAY} - 91 AND time < {_TODAY} AND sku IS NOT NULL GROUP BY ALL"""


EXPIRY_RISK = f"""
WITH packs AS (
    SELECT internal_cansku AS sku, {pack_date()} AS pack_date, (pack_date + 365 - {_TODAY})::INT AS days_left,
           sum(unit_rt)::DECIMAL(18,1) AS held
    FROM ({LATEST_STOCK}) WHERE status_rt = 'in-vault' AND {_IS_LABELLED} GROUP BY ALL HAVING held > 0
), rates AS (
    SELECT sku, sum(used) AS used
    FROM ({_build_daily_usage_sql("stock", "inventory_id", "inventory_id", "internal_cansku")}) GROUP BY 1
), queued AS (
    SELECT *, sum(held) OVER (PARTITION BY sku ORDER BY pack_date)
              - (coalesce(used, 0) * greatest(days_left, 0) / 91)::DECIMAL(18,1) AS surplus
    FROM packs LEFT JOIN rates USING (sku) WHERE pack_date IS NOT NULL
), expired AS (SELECT *, greatest(max(surplus) OVER (PARTITION BY sku ORDER BY pack_date), 0) AS lost FROM queued)
SELECT sku AS cansku_labelled, pack_date, days_left, held AS quantity_unit,
       (lost - lag(lost, 1, 0) OVER (PARTITION BY sku ORDER BY pack_date))::DECIMAL(18,1) AS expiring_units
FROM expired QUALIFY expiring_units > 0
UNION ALL SELECT sku, NULL, NULL, held, NULL FROM packs WHERE pack_date IS NULL"""

_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in INPUT_SCHEMAS["supply_log"].names[1:]
)
_LATEST_SUPPLIES = f"""
WITH supply_log AS (
    FROM main.supply_log WHERE nc_inventory_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(nc_inventory_id) ORDER BY {_TIEBREAK_ORDER}) = 1
) {LIVE_SUPPLIES}"""

SUPPLY_REORDER_LIST = f"""
WITH uses AS ({_build_daily_usage_sql("supply", "nc_inventory_id", "ncinventory_id", "lower(ncsku)")}),
days AS (SELECT DISTINCT sku, unnest(range({_TODAY} - 91, {_TODAY}, INTERVAL 1 day))::DATE AS day FROM uses),
needs AS (
    SELECT sku AS ncsku, sum(used) / 91 AS daily_units,
           ceil(daily_units * 14 + 1.645 * sqrt(14 * var_pop(coalesce(used, 0))))::BIGINT AS reorder_point
    FROM days LEFT JOIN uses USING (sku, day) GROUP BY 1
), held AS (
    SELECT lower(ncsku) AS ncsku, sum(unit_rt) AS held
    FROM ({_LATEST_SUPPLIES}) WHERE status_rt = 'in-vault' GROUP BY 1
)
SELECT needs.*, coalesce(held, 0)::DECIMAL(18,1) AS on_hand_units,
       ceil(reorder_point - on_hand_units + daily_units * 31)::BIGINT AS order_units
FROM needs LEFT JOIN held USING (ncsku) WHERE on_hand_units <= reorder_point"""
