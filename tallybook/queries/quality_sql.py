"""DuckDB SQL implementations of the data quality reports."""

from tallybook.operators.catalogue import LABEL_COLUMNS
from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.demand_sql import OPEN_ORDERS
from tallybook.queries.stock_sql import LIVE_STOCK, TIER_SKUS, greatest_text
from tallybook.schemas import INPUT_SCHEMAS

_DELTA_COLUMNS = (
    "quantity_change_unit, quantity_change_net_weight, quantity_change_gross_weight"
)

ALL_MOVES = f"""
SELECT 'stock' AS ledger, inventory_id, time, {_DELTA_COLUMNS} FROM stock_moves
UNION ALL SELECT 'supply', ncinventory_id, time, {_DELTA_COLUMNS} FROM supply_moves"""

_BOTH_LEDGERS = f"""
WITH moves AS (SELECT row_number() OVER () AS entry, lower(inventory_id) AS item, * FROM ({ALL_MOVES})),
counts AS (
    SELECT 'stock' AS ledger, lower(inventory_id) AS item, time AS counted, lower(status) AS status,
           lower(calculation_method) AS method, true AS logged
    FROM stock_log
    UNION ALL SELECT 'supply', lower(nc_inventory_id), time, lower(status), NULL, true FROM supply_log
)"""

VALIDATE_SOURCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS blank_count,
           count(*) FILTER (regexp_matches({column}::VARCHAR, '^ +[^ ]|[^ ] +$')) AS padded_count
    FROM {table}"""
    for table, schema in INPUT_SCHEMAS.items()
    for column in schema.names
)

IGNORED_MOVEMENTS = f"""{_BOTH_LEDGERS}
SELECT ledger, inventory_id, time, {_DELTA_COLUMNS},
       CASE WHEN inventory_id IS NULL THEN 'no_id' WHEN time IS NULL THEN 'no_time'
            WHEN count(logged) = 0 THEN 'unknown_id' WHEN count(counted) = 0 THEN 'undated_count'
            WHEN time = min(counted) THEN 'at_count' ELSE 'before_count' END AS reason
FROM moves LEFT JOIN counts USING (ledger, item)
GROUP BY entry, ledger, inventory_id, time, {_DELTA_COLUMNS} HAVING count(*) FILTER (counted < time) = 0"""

REPEATED_MOVEMENTS = f"""
SELECT ledger, lower(inventory_id) AS inventory_id, time, {_DELTA_COLUMNS}, count(*) AS copies,
       (sum(quantity_change_unit) - quantity_change_unit)::DECIMAL(18,1) AS surplus_units,
       (sum(quantity_change_gross_weight) - quantity_change_gross_weight)::DECIMAL(18,2) AS surplus_gross
FROM ({ALL_MOVES}) WHERE inventory_id IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING copies > 1"""

MISDATED_MOVEMENTS = f"""
WITH months AS (
    SELECT ledger, lower(inventory_id) AS inventory_id, min(time)::DATE AS first_day, max(time)::DATE AS last_day,
           count(*) AS move_count, count(is_count) AS counts, time::DATE > DATE '{REPORT_DATE}' + 31 AS is_future
    FROM (FROM ({ALL_MOVES})
          UNION ALL BY NAME SELECT 'stock' AS ledger, inventory_id, time, true AS is_count FROM stock_log
          UNION ALL BY NAME SELECT 'supply' AS ledger, nc_inventory_id AS inventory_id, time, true AS is_count
          FROM supply_log)
    WHERE time IS NOT NULL AND inventory_id IS NOT NULL GROUP BY 1, 2, is_future, date_trunc('month', time)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 180) OVER (PARTITION BY ledger, inventory_id ORDER BY first_day) AS spell
    FROM (SELECT *, first_day - lag(last_day) OVER (PARTITION BY ledger, inventory_id ORDER BY first_day) AS pause
          FROM months)
), trusted AS (
    SELECT ledger, inventory_id, is_future, spell, min(first_day) AS born, max(last_day) AS ended
    FROM numbered GROUP BY 1, 2, 3, 4
    QUALIFY sum(counts) > 0 OR 1 = row_number() OVER (
        PARTITION BY ledger, inventory_id ORDER BY is_future, sum(move_count) DESC, sum(counts) = 0, spell)
), lifetimes AS (SELECT ledger, inventory_id, min(born) AS born, max(ended) AS ended FROM trusted GROUP BY 1, 2)
SELECT ledger, inventory_id, first_day, last_day, move_count,
       CASE WHEN first_day - INTERVAL 1 year BETWEEN l.born AND l.ended + 180 THEN -1
            WHEN first_day + INTERVAL 1 year BETWEEN l.born AND l.ended + 180 THEN 1 END AS year_shift
FROM numbered JOIN lifetimes l USING (ledger, inventory_id)
LEFT JOIN trusted t USING (ledger, inventory_id, is_future, spell)
WHERE t.born IS NULL AND year_shift IS NOT NULL"""

INCOMPLETE_MOVEMENTS = f"""{_BOTH_LEDGERS}
SELECT inventory_id, time, {_DELTA_COLUMNS}, quantity_change_unit IS NULL AS missing_unit,
       quantity_change_gross_weight IS NULL AND bool_or(method = 'gross') AS missing_gross
FROM moves JOIN counts USING (ledger, item) WHERE counted < time AND method IN ('net', 'gross')
GROUP BY entry, inventory_id, time, {_DELTA_COLUMNS} HAVING missing_unit OR missing_gross"""

DUPLICATE_LOG_IDS = f"""{_BOTH_LEDGERS},
repeated AS (
    SELECT ledger, item, count(*) AS log_rows, count(*) FILTER (status IS DISTINCT FROM 'closed') AS open_rows,
           min(counted) AS first_time, max(counted) AS last_time
    FROM counts WHERE item IS NOT NULL GROUP BY ALL HAVING log_rows > 1
), overcounted AS (
    SELECT entry, ledger, item, {_DELTA_COLUMNS}, count(*) - 1 AS extra
    FROM moves JOIN counts USING (ledger, item) WHERE counted < time GROUP BY ALL HAVING extra > 0
)
SELECT ledger, item AS inventory_id, log_rows, open_rows, first_time, last_time,
       count(entry) AS overcounted_moves,
       coalesce(sum(quantity_change_unit * extra), 0)::DECIMAL(18,1) AS overcounted_units,
       coalesce(sum(quantity_change_gross_weight * extra), 0)::DECIMAL(18,2) AS overcounted_gross
FROM repeated LEFT JOIN overcounted USING (ledger, item) GROUP BY ALL"""

OPENING_WEIGHT_MISMATCHES = """
SELECT inventory_id, time, quantity_gram, gross_weight, tare_weight,
       (gross_weight - tare_weight - quantity_gram)::DECIMAL(18,2) AS difference,
       if(difference IS NULL, 'missing_weight', 'mismatch') AS problem
FROM stock_log WHERE difference IS DISTINCT FROM 0"""

STOCK_ERROR_CAUSES = f"""
SELECT inventory_id, status_rt, unit_rt, gross_weight_rt, net_weight_rt, CASE
    WHEN status_rt = 'error_POD' THEN 'future_pack_date'
    WHEN (lower(status) IN ('active', 'outsidelp')) IS NOT TRUE THEN 'unknown_status'
    WHEN (lower(calculation_method) IN ('net', 'gross')) IS NOT TRUE THEN 'unknown_method'
    WHEN lower(status) = 'outsidelp' AND lower(calculation_method) = 'gross' THEN 'weighed_outside'
    WHEN number_of_unit + quantity_gram IS NULL THEN 'missing_count'
    WHEN unit_rt >= 0 AND net_weight_rt >= 0 THEN 'empty_with_remainder'
    ELSE 'overdrawn' END AS cause
FROM ({LIVE_STOCK}) WHERE contains(status_rt, 'error')"""

UNIT_ONLY_WEIGHT_DRIFT = f"""
SELECT *, (net_weight_rt - implied_net)::DECIMAL(18,2) AS drift FROM (
    SELECT inventory_id, status_rt, unit_rt, net_weight_rt,
           (unit_rt::DECIMAL(28,1) * quantity_gram / nullif(number_of_unit, 0))::DECIMAL(28,8)::DECIMAL(18,2)
           AS implied_net
    FROM ({LIVE_STOCK}) WHERE lower(calculation_method) = 'net' AND number_of_unit > 0
) WHERE drift <> 0"""

UNMAPPED_STOCK = f"""
SELECT internal_cansku, {greatest_text("product_description")} AS product_description, count(*) AS item_rows,
       sum(unit_rt)::DECIMAL(18,1) AS quantity_unit, sum(net_weight_rt)::DECIMAL(18,2) AS net_weight
FROM ({LIVE_STOCK}) ANTI JOIN ({TIER_SKUS}) USING (internal_cansku) GROUP BY 1"""

SHARED_SKU_INFLATION = f"""
SELECT tier, internal_cansku, map_rows, gtin_count,
       sum(unit_rt * map_rows)::DECIMAL(18,1) AS reported_units,
       sum(net_weight_rt * map_rows)::DECIMAL(18,2) AS reported_net,
       sum(unit_rt)::DECIMAL(18,1) AS actual_units, sum(net_weight_rt)::DECIMAL(18,2) AS actual_net
FROM ({LIVE_STOCK}) JOIN (
    SELECT tier, internal_cansku, count(*) AS map_rows, count(DISTINCT lower(gtin)) AS gtin_count
    FROM ({TIER_SKUS}) GROUP BY ALL HAVING map_rows > 1
) USING (internal_cansku)
WHERE tier = 'bulk' OR status_rt = 'in-vault' GROUP BY ALL"""

UNMAPPED_LINES = f"""
FROM ({OPEN_ORDERS}) o ANTI JOIN customer_skus c ON lower(o.customersku) = lower(c.customersku)"""

UNMAPPED_ORDERS = f"""
SELECT lower(customersku) AS customersku, count(*) AS line_count, count(DISTINCT lower(po_number)) AS order_count,
       sum(quantity_unit)::DECIMAL(18,1) AS quantity_unit, min(po_shipdate) AS earliest_shipdate
FROM ({UNMAPPED_LINES}) GROUP BY 1"""

ORDER_CASE_MISMATCHES = f"""
SELECT po_number, customersku, quantity_unit, unitpercase, cases,
       quantity_unit + unitpercase + cases IS NULL AS missing_figure,
       (quantity_unit <> unitpercase::DECIMAL(28,1) * cases) IS TRUE AS wrong_total,
       list_contains(sizes, unitpercase) IS FALSE AS wrong_case_size
FROM ({OPEN_ORDERS}) LEFT JOIN (
    SELECT lower(customersku) AS sku, list(case_size::DECIMAL(10,1)) AS sizes
    FROM customer_skus WHERE case_size IS NOT NULL GROUP BY 1
) ON lower(customersku) = sku
WHERE missing_figure OR wrong_total OR wrong_case_size"""

BARCODE_PROBLEMS = r"""
WITH used AS (
    SELECT table_name, column_name, barcode, count(*) AS row_count FROM (
        SELECT 'customer_skus' AS table_name, 'productgtin' AS column_name, productgtin AS barcode FROM customer_skus
        UNION ALL SELECT 'customer_skus', 'casegtin', casegtin FROM customer_skus
        UNION ALL SELECT 'forecast', 'product_gtin', product_gtin FROM forecast
        UNION ALL SELECT 'product_map', 'gtin', gtin FROM product_map
    ) GROUP BY ALL
), checked AS (
    SELECT used.*, if(lower(min(gtin)) <> lower(barcode), min(gtin), NULL) AS suggested_barcode,
           bool_or(lower(gtin) = lower(barcode)) IS TRUE AS is_mapped, lpad(barcode, 14, '0') AS padded
    FROM used LEFT JOIN product_map ON ltrim(lower(barcode), '0') = ltrim(lower(gtin), '0') GROUP BY 1, 2, 3, 4
)
SELECT table_name, column_name, barcode, row_count, CASE
    WHEN coalesce(trim(barcode, ' '), '') = '' THEN 'missing'
    WHEN regexp_full_match(lower(barcode), '[\d.]+e\+?\d+') THEN 'scientific_notation'
    WHEN suggested_barcode IS NOT NULL THEN 'leading_zeros'
    WHEN NOT regexp_full_match(barcode, '\d{8}|\d{12,14}')
      OR list_sum([try_cast(padded[n] AS INTEGER) * if(n % 2 = 1, 3, 1) FOR n IN range(1, 15)]) % 10 <> 0
    THEN 'not_a_gtin'
    WHEN NOT is_mapped AND column_name <> 'casegtin' THEN 'not_in_product_map' END AS problem, suggested_barcode
FROM checked WHERE problem IS NOT NULL"""

CATALOGUE_CONFLICTS = f"""
SELECT sku AS customersku, catalogue_rows, product_count, coalesce(sum(quantity_unit), 0)::DECIMAL(18,1) AS open_units,
       (open_units * (catalogue_rows - 1))::DECIMAL(18,1) AS overcounted_units
FROM (SELECT lower(customersku) AS sku, count(*) AS catalogue_rows, count(DISTINCT lower(productgtin)) AS product_count
      FROM customer_skus WHERE customersku IS NOT NULL GROUP BY 1 HAVING catalogue_rows > 1)
LEFT JOIN ({OPEN_ORDERS}) o ON lower(o.customersku) = sku GROUP BY 1, 2, 3"""

_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label, count(*) AS row_count"
    f" FROM {table} GROUP BY ALL"
    for table, columns in LABEL_COLUMNS.items()
    for column in columns
)

LABEL_VARIANTS = f"""
SELECT *, lower(label) != lower(usual_label) AS splits_reports FROM (
    SELECT *, first(label) OVER (
        PARTITION BY table_name, column_name, regexp_replace(trim(lower(label), ' '), ' +', ' ', 'g')
        ORDER BY row_count DESC, label) AS usual_label
    FROM ({_SPELLINGS}))
WHERE label != usual_label"""
