"""DuckDB SQL implementations of the warehouse reports."""

from tallybook.queries.defaults import REPORT_DATE
from tallybook.queries.stock_sql import IN_VAULT, STOCK_REPORT, TIER_SKUS, pack_date

STOCK_ROLLUP = f"""
SELECT detail, if(detail >= 1, product_status, NULL) AS product_status,
       if(detail >= 2, lower(location), NULL) AS location, if(detail >= 3, lower(stage), NULL) AS stage,
       count(*) AS item_rows, sum(quantity_unit)::DECIMAL(18,1) AS quantity_unit,
       sum(net_weight)::DECIMAL(18,2) AS net_weight
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail FROM ({STOCK_REPORT})) GROUP BY 1, 2, 3, 4"""

STOCK_AGING = f"""
WITH aged AS (
    SELECT tier, internal_cansku, net_weight_rt AS weight, (DATE '{REPORT_DATE}' - {pack_date()})::INTEGER AS age
    FROM ({IN_VAULT}) JOIN (SELECT DISTINCT tier, internal_cansku FROM ({TIER_SKUS})) USING (internal_cansku)
), ranked AS (
    SELECT *, sum(weight) OVER (PARTITION BY tier, internal_cansku ORDER BY age NULLS LAST) AS up_to_here,
           sum(weight) FILTER (age IS NOT NULL) OVER (PARTITION BY tier, internal_cansku) AS dated
    FROM aged
)
SELECT tier, internal_cansku, count(*) AS item_rows, sum(weight)::DECIMAL(18,2) AS net_weight,
       coalesce(sum(weight) FILTER (age IS NULL), 0)::DECIMAL(18,2) AS undated_net, max(age) AS oldest_days,
       sum(age * weight)::DOUBLE / max(dated)::DOUBLE AS mean_days,
       min(age) FILTER (2 * up_to_here >= dated) AS median_days
FROM ranked GROUP BY 1, 2"""

IDLE_STOCK = f"""
SELECT lower(location) AS location,
       (rank() OVER (PARTITION BY lower(location) ORDER BY net_weight_rt DESC))::INTEGER AS weight_rank,
       inventory_id, internal_cansku, unit_rt AS quantity_unit, net_weight_rt AS net_weight,
       (DATE '{REPORT_DATE}' - real_time::DATE)::INTEGER AS idle_days
FROM ({IN_VAULT}) WHERE idle_days > 31 QUALIFY weight_rank <= 10"""
