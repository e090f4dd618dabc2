"""DuckDB SQL implementations of the supply reports."""

from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.stock_sql import greatest_text

_FOLLOWS_COUNT = (
    "lower(m.ncinventory_id) = lower(c.nc_inventory_id) AND c.time < m.time"
)

SUPPLY_MOVE_TOTALS = f"""
SELECT lower(m.ncinventory_id) AS ncinventory_id,
       sum(quantity_change_unit)::DECIMAL(18,2) AS unit_change,
       sum(quantity_change_gross_weight)::DECIMAL(18,2) AS gross_weight_change,
       sum(quantity_change_net_weight)::DECIMAL(18,2) AS net_weight_sum,
       min(c.time) AS start_time, max(m.time) AS real_time, {greatest_text("stage_change")} AS stage_change
FROM supply_moves m JOIN supply_log c ON {_FOLLOWS_COUNT}
GROUP BY 1"""

LIVE_SUPPLIES = f"""
SELECT *, CASE
    WHEN net_weight_rt > 0
    THEN CASE lower(status) WHEN 'active' THEN 'in-vault' WHEN 'outsidelp' THEN 'outside-LP' ELSE 'error' END
    ELSE if(lower(status) = 'active' AND net_weight_rt IS NOT NULL AND gross_weight_rt = 0,
            'outside-vault', 'error') END AS status_rt
FROM (
    SELECT c.*, net_weight_sum, gross_weight_change,
           (number_of_unit + coalesce(unit_change, 0))::DECIMAL(18,1) AS unit_rt,
           (gross_weight + coalesce(gross_weight_change, 0))::DECIMAL(18,2) AS gross_weight_rt,
           (coalesce(if(lower(calculation_method) = 'net', net_weight_sum, gross_weight_change), 0)
            + quantity_gram_or_unit)::DECIMAL(18,2) AS net_weight_rt,
           if(t.real_time > c.time, t.real_time, c.time) AS real_time, stage AS stage_rt
    FROM supply_log c LEFT JOIN ({SUPPLY_MOVE_TOTALS}) t ON lower(nc_inventory_id) = ncinventory_id
    WHERE lower(status) IS DISTINCT FROM 'closed')"""

SUPPLY_POSITION = f"""
SELECT * EXCLUDE (time, gross_weight, status, calculation_method, net_weight_sum, gross_weight_change)
FROM ({LIVE_SUPPLIES})"""

SUPPLY_REPORT = f"""
SELECT nc_inventory_id AS ncinventory_id, status_rt AS product_status, location, stage, product_description,
       lot_number, pack_on_date, unit_rt AS quantity_unit, unit AS unit_name, gross_weight_rt AS gross_weight,
       net_weight_rt AS net_weight, real_time AS check_time, note
FROM ({LIVE_SUPPLIES})"""

SUPPLY_SUMMARY = f"""
SELECT {", ".join(f"{greatest_text(name)} AS {name}" for name in ("ncsku", "location", "stage", "category"))},
       {greatest_text("product_description")} AS product_description,
       sum(unit_rt)::DECIMAL(18,1) AS number_of_unit, {greatest_text("unit")} AS unit,
       avg(net_qty_per_unit)::DECIMAL(18,6)::DECIMAL(10,2) AS avg_netqty_per_unit,
       sum(quantity_gram_or_unit)::DECIMAL(18,2) AS quantity_gram_or_unit
FROM ({LIVE_SUPPLIES}) GROUP BY lower(ncsku)"""

SUPPLY_DAYS_OF_COVER = f"""
WITH held AS (
    SELECT lower(ncsku) AS ncsku, sum(unit_rt) AS held FROM ({LIVE_SUPPLIES})
    WHERE status_rt = 'in-vault' GROUP BY 1
), withdrawals AS (
    SELECT row_number() OVER () AS entry, * FROM supply_moves
    WHERE quantity_change_unit < 0 AND time >= DATE '{REPORT_DATE}' - 31 AND time < DATE '{REPORT_DATE}'
), used AS (
    SELECT ncsku, -sum(quantity_change_unit) AS used
    FROM (SELECT DISTINCT entry, quantity_change_unit, lower(ncsku) AS ncsku
          FROM withdrawals m JOIN supply_log c ON {_FOLLOWS_COUNT})
    GROUP BY 1
)
SELECT ncsku, coalesce(held, 0)::DECIMAL(18,1) AS on_hand_units, coalesce(used, 0)::DECIMAL(18,1) AS used_units,
       (31 * coalesce(held, 0))::DOUBLE / used::DOUBLE AS days_of_cover
FROM (SELECT DISTINCT lower(ncsku) AS ncsku FROM supply_log WHERE ncsku IS NOT NULL)
LEFT JOIN held USING (ncsku) LEFT JOIN used USING (ncsku)"""

SUPPLY_STAGE_HISTORY = f"""
WITH events AS (
    SELECT lower(id) AS id, time, max(lower(stage)) AS stage
    FROM (SELECT nc_inventory_id AS id, time, stage FROM supply_log
          UNION ALL
          SELECT ncinventory_id, m.time, stage_change FROM supply_moves m JOIN supply_log c ON {_FOLLOWS_COUNT})
    WHERE id IS NOT NULL AND time IS NOT NULL AND stage <> '' GROUP BY 1, 2
), starts AS (
    FROM events QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY id ORDER BY time)
)
SELECT id AS ncinventory_id, time AS valid_from, lead(time) OVER (PARTITION BY id ORDER BY time) AS valid_to,
       stage
FROM starts"""
