"""DuckDB SQL batch equivalents of the streaming job outputs, computed over the full input tables."""

from tallybook.queries.jobs_sql import SHEET_REJECTS, loaded
from tallybook.queries.planning_sql import LABELLED_SKUS
from tallybook.queries.quality_sql import ALL_MOVES
from tallybook.queries.stock_sql import IN_VAULT, STOCK_REPORT
from tallybook.schemas import SHEET_NAMES

SHEET_ACCOUNTS = f"""
SELECT sheet, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       sum(coalesce(number_of_unit, quantity_change_unit, quantity_unit, 0))::DECIMAL(18,1) AS unit_total
FROM ({" UNION ALL BY NAME ".join(map(loaded, SHEET_NAMES))} UNION ALL BY NAME {SHEET_REJECTS}) GROUP BY 1"""

STOCK_BALANCES = f"""
SELECT inventory_id, product_status, location, internal_cansku, quantity_unit, gross_weight, net_weight, check_time
FROM ({STOCK_REPORT})"""

DAILY_FLOW = f"""
SELECT ledger, time::DATE AS move_date, count(*) AS move_count,
       sum(greatest(quantity_change_unit, 0))::DECIMAL(18,1) AS units_in,
       sum(greatest(-quantity_change_unit, 0))::DECIMAL(18,1) AS units_out,
       sum(greatest(quantity_change_gross_weight, 0))::DECIMAL(18,2) AS gross_in,
       sum(greatest(-quantity_change_gross_weight, 0))::DECIMAL(18,2) AS gross_out
FROM ({ALL_MOVES}) WHERE time IS NOT NULL GROUP BY 1, 2"""

LOW_STOCK_ALERTS = f"""
WITH thresholds AS (SELECT lower(product_gtin) AS gtin, sum(qty) AS wanted FROM forecast GROUP BY 1),
held AS (
    SELECT gtin, sum(unit_rt) AS held FROM ({IN_VAULT}) JOIN ({LABELLED_SKUS}) USING (internal_cansku) GROUP BY 1
)
SELECT gtin AS productgtin, wanted::DECIMAL(18,1) AS threshold_qty_unit,
       coalesce(held, 0)::DECIMAL(18,1) AS labelled_units, (wanted - labelled_units)::DECIMAL(18,1) AS deficit_units
FROM thresholds LEFT JOIN held USING (gtin) WHERE gtin IS NOT NULL AND deficit_units > 0"""
