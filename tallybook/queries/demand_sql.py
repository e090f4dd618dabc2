"""DuckDB SQL reference queries for the order and demand reports."""

from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.stock_sql import (
    BULK_SUMMARY,
    LABELLED_SUMMARY,
    PACKAGED_SUMMARY,
    greatest_text,
)
from tallybook.schemas import PUBLISHED_SCHEMAS

WELL_SHAPED_DATE = (
    r"if(regexp_full_match(po_shipdate, '\d{4}-\d\d-\d\d'), po_shipdate, NULL)"
)
SHIP_DATE = f"if(po_shipdate >= '0001', try_cast({WELL_SHAPED_DATE} AS DATE), NULL)"

OPEN_ORDERS = f"""
SELECT status, {SHIP_DATE} AS po_shipdate, sales_stream, distributor_stream, po_number, customersku,
       product_name, quantity_unit, excisedfor AS cra, unitpercase, cases, shipto AS receiver
FROM shipments WHERE lower(status) = 'not started'"""

ORDER_DETAILS = f"SELECT * EXCLUDE (sales_stream, distributor_stream, customersku) FROM ({OPEN_ORDERS})"

RESOLVE_CUSTOMER_SKUS = f"""
SELECT po_number, po_shipdate, o.customersku, product_name, quantity_unit, cases,
       productgtin, casegtin, case_size
FROM ({OPEN_ORDERS}) o JOIN customer_skus c ON lower(o.customersku) = lower(c.customersku)"""

ORDER_SUMMARY = f"""
SELECT DISTINCT min(po_shipdate) AS earliest_shipdate, max(po_shipdate) AS latest_shipdate,
       {greatest_text("productgtin")} AS productgtin, '''' || {greatest_text("casegtin")} AS casegtin,
       {greatest_text("product_name")} AS product_name, sum(quantity_unit)::DECIMAL(18,1) AS quantity_unit,
       max(case_size) AS case_size, sum(cases)::DECIMAL(18,1) AS cases
FROM ({RESOLVE_CUSTOMER_SKUS}) GROUP BY lower(product_name || casegtin)"""

ORDER_BACKLOG = f"""
SELECT lower(distributor_stream) AS distributor_stream, lower(receiver) AS receiver,
       count(DISTINCT lower(po_number)) AS order_count, count(*) AS line_count,
       coalesce(sum(quantity_unit), 0)::DECIMAL(18,1) AS open_units,
       coalesce(sum(quantity_unit) FILTER (late > 0), 0)::DECIMAL(18,1) AS overdue_units,
       coalesce(sum(quantity_unit) FILTER (late <= 0), 0)::DECIMAL(18,1) AS upcoming_units,
       coalesce(sum(quantity_unit) FILTER (late IS NULL), 0)::DECIMAL(18,1) AS undated_units,
       (max(late) FILTER (late > 0))::INTEGER AS max_days_overdue
FROM (SELECT *, DATE '{REPORT_DATE}' - po_shipdate AS late FROM ({OPEN_ORDERS})) GROUP BY 1, 2"""

EXCISE_DEMAND = f"""
SELECT *, (sum(quantity_unit) OVER (PARTITION BY cra ORDER BY week_start NULLS LAST))::DECIMAL(18,1)
          AS cumulative_units
FROM (SELECT lower(cra) AS cra, date_trunc('week', po_shipdate)::DATE AS week_start, count(*) AS line_count,
             coalesce(sum(quantity_unit), 0)::DECIMAL(18,1) AS quantity_unit,
             coalesce(sum(cases), 0)::DECIMAL(18,1) AS cases
      FROM ({OPEN_ORDERS}) GROUP BY 1, 2)"""

STACK_DEMAND = f"""
SELECT productgtin, product_name, quantity_unit AS po_qty_unit, NULL::DECIMAL(18,1) AS threshold_qty_unit
FROM ({ORDER_SUMMARY})
UNION ALL SELECT product_gtin, product_name, NULL, qty FROM forecast"""

CONSOLIDATE_DEMAND = f"""
SELECT {greatest_text("productgtin")} AS productgtin, {greatest_text("product_name")} AS product_name,
       sum(po_qty_unit)::DECIMAL(18,1) AS po_qty_unit,
       sum(threshold_qty_unit)::DECIMAL(18,1) AS threshold_qty_unit
FROM ({STACK_DEMAND}) GROUP BY lower(product_name), productgtin IS NULL OR product_name IS NULL"""


def _join_tier_stock(
    plan_sql: str, tier: str, summary_sql: str, extra_columns: str = ""
) -> str:
    return f"""
    SELECT * EXCLUDE (product) FROM ({plan_sql}) LEFT JOIN (
        SELECT lower(gtin) AS product, quantity_unit AS inventory_{tier}_unit {extra_columns}
        FROM product_map p JOIN ({summary_sql}) s ON p.cansku_{tier} = s.cansku_{tier}::BIGINT
        QUALIFY row_number() OVER (PARTITION BY lower(gtin) ORDER BY p.cansku_{tier} DESC) = 1
    ) ON lower(productgtin) = product"""


_BULK_WEIGHT = ", net_weight::DECIMAL(18,1) AS inventory_bulk_netweight"
PLAN_LABELLED_STOCK = _join_tier_stock(CONSOLIDATE_DEMAND, "labelled", LABELLED_SUMMARY)
PLAN_PACKAGED_STOCK = _join_tier_stock(CONSOLIDATE_DEMAND, "packaged", PACKAGED_SUMMARY)
PLAN_BULK_STOCK = _join_tier_stock(
    CONSOLIDATE_DEMAND, "bulk", BULK_SUMMARY, _BULK_WEIGHT
)

_FINISHED_TIERS = _join_tier_stock(PLAN_LABELLED_STOCK, "packaged", PACKAGED_SUMMARY)
DEMAND_VS_STOCK = f"""
SELECT productgtin, product_name, po_qty_unit, threshold_qty_unit, NULL::DECIMAL(18,1) AS netweight_per_unit,
       COLUMNS('^inventory_')
FROM ({_join_tier_stock(_FINISHED_TIERS, "bulk", BULK_SUMMARY, _BULK_WEIGHT)})"""

DEMAND_BY_GTIN = f"""
WITH ordered AS (
    SELECT gtin, sum(quantity_unit) AS ordered FROM ({OPEN_ORDERS})
    JOIN (SELECT DISTINCT lower(customersku) AS sku, lower(productgtin) AS gtin FROM customer_skus)
    ON lower(customersku) = sku GROUP BY 1
), wanted AS (SELECT lower(product_gtin) AS gtin, sum(qty) AS wanted FROM forecast GROUP BY 1),
planned AS (SELECT lower(productgtin) AS gtin, sum(po_qty_unit) AS planned FROM ({CONSOLIDATE_DEMAND}) GROUP BY 1)
SELECT gtin AS productgtin, coalesce(ordered, 0)::DECIMAL(18,1) AS po_qty_unit,
       coalesce(wanted, 0)::DECIMAL(18,1) AS threshold_qty_unit,
       coalesce(planned, 0)::DECIMAL(18,1) AS planned_po_qty_unit,
       (coalesce(planned, 0) - coalesce(ordered, 0))::DECIMAL(18,1) AS misplaced_units
FROM ordered FULL JOIN wanted USING (gtin) LEFT JOIN planned USING (gtin) WHERE gtin IS NOT NULL"""

UNSTOCKED_PLAN = f"""
SELECT *, {", ".join(f"NULL::DECIMAL(18,1) AS {name}" for name in PUBLISHED_SCHEMAS["demand_vs_stock"].names[4:])}
FROM ({CONSOLIDATE_DEMAND})"""
