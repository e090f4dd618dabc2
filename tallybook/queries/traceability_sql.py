"""DuckDB SQL implementations of the lot and genealogy reports."""

from tallybook.queries.history_sql import LATEST_STOCK
from tallybook.queries.stock_sql import LIVE_STOCK

_HOLDINGS = """
coalesce(sum(net_weight_rt) FILTER (status_rt = 'in-vault'), 0)::DECIMAL(18,2) AS vault_net,
coalesce(sum(net_weight_rt) FILTER (status_rt = 'outside-LP available'), 0)::DECIMAL(18,2) AS outside_net,
count(*) FILTER (contains(status_rt, 'error')) AS error_rows"""

LOT_TRACE = f"""
WITH lots AS (
    SELECT lower(lot_number) AS lot, count(DISTINCT lower(inventory_id)) AS item_count, min(time) AS first_time,
           list_sort(list_distinct(list(lower(location)))) AS locations
    FROM stock_log WHERE lower(lot_number) NOT IN ('', 'na') GROUP BY 1
)
SELECT lot AS lot_number, item_count, first_time, locations, {_HOLDINGS}
FROM lots LEFT JOIN ({LIVE_STOCK}) live ON lot = lower(live.lot_number) GROUP BY 1, 2, 3, 4"""

ITEM_GENEALOGY = """
WITH RECURSIVE claims AS (
    SELECT lower(inventory_id) AS item,
           if(starts_with(lower(note), 'from '), split_part(lower(note)[6:], ';', 1), NULL) AS source
    FROM stock_log WHERE inventory_id IS NOT NULL
), parents AS (
    SELECT item, min(source) FILTER (source IN (SELECT item FROM claims)) AS parent FROM claims GROUP BY 1
), descent AS (
    SELECT item, item AS root, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.item, root, depth + 1 FROM parents JOIN descent ON parent = descent.item
)
SELECT item AS inventory_id, parent AS parent_id, root AS root_id, depth FROM parents LEFT JOIN descent USING (item)"""

MATERIAL_TRACE = f"""
SELECT root_id, count(DISTINCT g.inventory_id) FILTER (parent_id IS NOT NULL) AS descendants,
       max(depth) AS generations, {_HOLDINGS}
FROM ({ITEM_GENEALOGY}) g LEFT JOIN ({LATEST_STOCK}) live ON g.inventory_id = lower(live.inventory_id) GROUP BY 1"""

PRODUCTION_YIELD = f"""
WITH first_counts AS (
    SELECT * REPLACE (lower(inventory_id) AS inventory_id, lower(calculation_method) AS calculation_method)
    FROM stock_log WHERE time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY lower(inventory_id) ORDER BY time, quantity_gram NULLS FIRST,
                                   number_of_unit NULLS FIRST, lower(calculation_method) NULLS FIRST)
), made AS (
    SELECT parent_id, count(*) AS items_made, coalesce(sum(quantity_gram), 0)::DECIMAL(18,2) AS made_net
    FROM ({ITEM_GENEALOGY}) LEFT JOIN first_counts USING (inventory_id) WHERE parent_id != inventory_id GROUP BY 1
), taken AS (
    SELECT c.inventory_id AS parent_id, -sum(least(quantity_change_gross_weight, 0)) AS gross,
           -sum(least(quantity_change_net_weight, 0)) AS net,
           -sum(least(quantity_change_unit, 0)) FILTER (quantity_change_net_weight IS NULL) AS units
    FROM stock_moves m JOIN first_counts c ON lower(m.inventory_id) = c.inventory_id AND m.time > c.time GROUP BY 1
), sources AS (
    SELECT *, if(number_of_unit > 0, units * quantity_gram / number_of_unit, 0)::DECIMAL(28,7) AS unweighed
    FROM made LEFT JOIN taken USING (parent_id) LEFT JOIN first_counts ON parent_id = inventory_id
)
SELECT parent_id AS inventory_id, items_made,
       coalesce(if(calculation_method = 'gross', gross, net + coalesce(unweighed::DECIMAL(18,2), 0)), 0)
       ::DECIMAL(18,2) AS used_net,
       made_net, (used_net - made_net)::DECIMAL(18,2) AS unaccounted_net,
       if(used_net > 0, made_net / used_net, NULL) AS yield_share
FROM sources"""
