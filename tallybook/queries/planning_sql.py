"""The planning reports in plain DuckDB SQL."""

from tallybook.queries.demand_sql import DEMAND_VS_STOCK, OPEN_ORDERS
from tallybook.queries.history_sql import LATEST_STOCK, normalize_barcode
from tallybook.queries.stock_sql import IN_VAULT, pack_date

LABELLED_SKUS = "SELECT DISTINCT lower(gtin) AS gtin, cansku_labelled AS internal_cansku FROM product_map"

CORRECTED_DEMAND_PLAN = f"""
WITH ordered AS (
    SELECT product, sum(quantity_unit) AS ordered FROM ({OPEN_ORDERS})
    JOIN (SELECT lower(customersku) AS sku, max({normalize_barcode("productgtin")}) AS product
          FROM customer_skus GROUP BY 1) ON lower(customersku) = sku GROUP BY 1
), wanted AS (SELECT {normalize_barcode("product_gtin")} AS product, sum(qty) AS wanted FROM forecast GROUP BY 1),
skus AS (
    SELECT DISTINCT *
    FROM (SELECT {normalize_barcode("gtin")} AS product, unnest([0, 1, 2]) AS steps_left,
                 unnest([cansku_labelled, cansku_packaged, cansku_bulk]) AS internal_cansku FROM product_map)
    WHERE product IS NOT NULL QUALIFY steps_left = min(steps_left) OVER (PARTITION BY internal_cansku)
), claims AS (
    SELECT *, if(steps_left = 2, 100 * net, 10 * units)::HUGEINT AS stock,
           greatest(10 * (coalesce(ordered, 0) + coalesce(wanted, 0)), 0)::HUGEINT AS demand,
           if(sum(demand) OVER (PARTITION BY internal_cansku) > 0, demand, 1) AS weight
    FROM skus LEFT JOIN ordered USING (product) LEFT JOIN wanted USING (product)
    JOIN (SELECT internal_cansku, sum(unit_rt) AS units, sum(net_weight_rt) AS net
          FROM ({LATEST_STOCK}) WHERE status_rt = 'in-vault' GROUP BY 1) USING (internal_cansku)
), shares AS (
    SELECT product, steps_left, stock * so_far // total - stock * (so_far - weight) // total AS share
    FROM (SELECT *, sum(weight) OVER (PARTITION BY internal_cansku ORDER BY product) AS so_far,
                 sum(weight) OVER (PARTITION BY internal_cansku) AS total FROM claims)
), held AS (
    SELECT product, 0.1 * (sum(share) FILTER (steps_left = 0))::BIGINT AS labelled,
           0.1 * (sum(share) FILTER (steps_left = 1))::BIGINT AS packaged,
           0.01 * (sum(share) FILTER (steps_left = 2))::BIGINT AS bulk
    FROM shares GROUP BY 1
)
SELECT product AS productgtin, coalesce(ordered, 0)::DECIMAL(18,1) AS po_qty_unit,
       coalesce(wanted, 0)::DECIMAL(18,1) AS threshold_qty_unit, coalesce(labelled, 0)::DECIMAL(18,1) AS labelled_units,
       coalesce(packaged, 0)::DECIMAL(18,1) AS packaged_units, coalesce(bulk, 0)::DECIMAL(18,2) AS bulk_net,
       greatest(po_qty_unit + threshold_qty_unit - labelled_units - packaged_units, 0)::DECIMAL(18,1) AS short_units
FROM ordered FULL JOIN wanted USING (product) FULL JOIN held USING (product) WHERE product IS NOT NULL"""

PRODUCTION_SHORTFALL = f"""
WITH weights AS (
    SELECT gtin, (sum(quantity_gram) / sum(number_of_unit))::DECIMAL(28,9)::DECIMAL(18,1) AS weight
    FROM stock_log JOIN ({LABELLED_SKUS}) USING (internal_cansku)
    WHERE quantity_gram > 0 AND number_of_unit > 0 GROUP BY 1
)
SELECT productgtin, product_name,
       (greatest(po_qty_unit, 0) + greatest(threshold_qty_unit, 0))::DECIMAL(18,1) AS demand_unit,
       greatest(demand_unit - greatest(inventory_labelled_unit, 0), 0)::DECIMAL(18,1) AS labelled_needed_unit,
       greatest(labelled_needed_unit - greatest(inventory_packaged_unit, 0), 0)::DECIMAL(18,1)
       AS packaged_needed_unit,
       weight AS netweight_per_unit,
       CASE WHEN packaged_needed_unit = 0 OR weight IS NOT NULL
            THEN greatest(packaged_needed_unit::DECIMAL(28,1) * weight - greatest(inventory_bulk_netweight, 0), 0)
       END::DECIMAL(18,1) AS bulk_needed_gram
FROM ({DEMAND_VS_STOCK}) LEFT JOIN weights ON lower(productgtin) = gtin"""

BULK_REQUIREMENTS = f"""
WITH sources AS (SELECT lower(gtin) AS gtin, max(cansku_bulk) AS cansku_bulk FROM product_map GROUP BY 1),
held AS (SELECT internal_cansku AS cansku_bulk, sum(net_weight_rt) AS held FROM ({IN_VAULT}) GROUP BY 1)
SELECT cansku_bulk, count(*) AS product_count, count(*) - count(netweight_per_unit) AS unknown_weight_count,
       coalesce(sum(packaged_needed_unit::DECIMAL(28,1) * netweight_per_unit), 0)::DECIMAL(18,2) AS required_gram,
       coalesce(max(held), 0)::DECIMAL(18,2) AS available_gram,
       greatest(required_gram - available_gram, 0)::DECIMAL(18,2) AS short_gram
FROM ({PRODUCTION_SHORTFALL}) JOIN sources ON lower(productgtin) = gtin LEFT JOIN held USING (cansku_bulk)
WHERE packaged_needed_unit > 0 AND cansku_bulk IS NOT NULL GROUP BY 1"""

# Open order lines with a positive quantity, joined to their labelled SKU (null if unmapped).
DEMAND_LINES = f"""
SELECT cansku_labelled, po_shipdate, lower(po_number) AS po_number, quantity_unit
FROM ({OPEN_ORDERS}) LEFT JOIN (
    SELECT lower(customersku) AS sku, max(cansku_labelled) AS cansku_labelled
    FROM customer_skus JOIN product_map ON lower(productgtin) = lower(gtin) GROUP BY 1
) ON lower(customersku) = sku
WHERE quantity_unit > 0"""

SUPPLY = f"SELECT internal_cansku AS cansku_labelled, sum(unit_rt) AS supply FROM ({IN_VAULT}) GROUP BY 1"

_QUEUED_ORDERS = f"""
SELECT *, sum(ordered_units) OVER (PARTITION BY cansku_labelled
                                   ORDER BY po_shipdate NULLS LAST, po_number NULLS LAST) AS order_end
FROM (SELECT cansku_labelled, po_shipdate, po_number, sum(quantity_unit)::DECIMAL(18,1) AS ordered_units
      FROM ({DEMAND_LINES}) WHERE cansku_labelled IS NOT NULL GROUP BY ALL)"""

ORDER_COVERAGE = f"""
SELECT cansku_labelled, po_shipdate, po_number, ordered_units,
       least(ordered_units, greatest(supply - order_end + ordered_units, 0))::DECIMAL(18,1) AS covered_units,
       (ordered_units - covered_units)::DECIMAL(18,1) AS short_units
FROM ({_QUEUED_ORDERS}) LEFT JOIN ({SUPPLY}) USING (cansku_labelled)"""

FIFO_PICK_LIST = f"""
WITH items AS (
    SELECT *, sum(held) OVER (PARTITION BY cansku_labelled
                              ORDER BY pack_date NULLS LAST, inventory_id NULLS LAST) AS item_end
    FROM (SELECT internal_cansku AS cansku_labelled, lower(inventory_id) AS inventory_id,
                 min({pack_date()}) AS pack_date, sum(unit_rt) AS held
          FROM ({IN_VAULT}) GROUP BY 1, 2)
)
SELECT cansku_labelled, po_shipdate, po_number, inventory_id, pack_date,
       (least(order_end, item_end) - greatest(order_end - ordered_units, item_end - held))::DECIMAL(18,1)
       AS picked_units
FROM ({_QUEUED_ORDERS}) JOIN items USING (cansku_labelled) WHERE picked_units > 0"""
