"""The stock history reports in plain DuckDB SQL."""

from tallybook.queries.defaults import REPORT_DATE, YEAR_END, YEAR_START
from tallybook.queries.demand_sql import SHIP_DATE
from tallybook.queries.stock_sql import LIVE_STOCK, TIER_SKUS, live_stock, net_weight
from tallybook.schemas import INPUT_SCHEMAS

_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in INPUT_SCHEMAS["stock_log"].names[1:]
)
_BALANCE_COLUMNS = "unit_rt, gross_weight_rt, net_weight_rt, real_time, status_rt"

LATEST_COUNTS = f"""
SELECT * REPLACE (lower(inventory_id) AS inventory_id) FROM stock_log WHERE inventory_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(inventory_id) ORDER BY {_TIEBREAK_ORDER}) = 1"""

_COUNTS = f"""
SELECT * REPLACE (lower(inventory_id) AS inventory_id) FROM stock_log
WHERE inventory_id IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(inventory_id), time ORDER BY {_TIEBREAK_ORDER}) = 1"""

_ENTRIES = f"""
WITH counts AS ({_COUNTS}), times AS (
    SELECT lower(inventory_id) AS inventory_id, time, coalesce(sum(quantity_change_unit), 0) AS u,
           coalesce(sum(quantity_change_net_weight), 0) AS n, coalesce(sum(quantity_change_gross_weight), 0) AS g,
           coalesce(sum(quantity_change_unit) FILTER (quantity_change_net_weight IS NULL), 0) AS w
    FROM (FROM stock_moves UNION ALL BY NAME SELECT inventory_id, time FROM counts)
    WHERE time IS NOT NULL GROUP BY 1, 2
), moved AS (
    SELECT c.* REPLACE (t.time AS time), t.time = c.time AS is_count, if(is_count, 0, u) AS unit_change,
           sum(if(is_count, 0, u)) OVER since AS units, sum(if(is_count, 0, n)) OVER since AS net,
           sum(if(is_count, 0, g)) OVER since AS gross, sum(if(is_count, 0, w)) OVER since AS unweighed
    FROM times t ASOF JOIN counts c ON t.inventory_id = c.inventory_id AND t.time >= c.time
    WINDOW since AS (PARTITION BY c.inventory_id, c.time ORDER BY t.time)
)
SELECT inventory_id, time, internal_cansku, is_count, unit_change::DECIMAL(18,1) AS unit_change,
       (number_of_unit + units)::DECIMAL(18,1) AS unit_balance,
       (gross_weight + gross)::DECIMAL(18,2) AS gross_balance, {net_weight("net", "gross")} AS net_balance,
       lower(location) AS location, lead(time) OVER (PARTITION BY inventory_id ORDER BY time) AS next_time,
       lower(status) AS status, unweighed,
       if(lower(calculation_method) = 'net' AND number_of_unit > 0,
          (100 * quantity_gram)::BIGINT / (100 * number_of_unit)::BIGINT, NULL) AS unit_weight
FROM moved"""

STOCK_CARD = f"SELECT * EXCLUDE (location, next_time, status, unweighed, unit_weight) FROM ({_ENTRIES})"

OVERDRAFT_EPISODES = f"""
WITH card AS (
    SELECT *, count(*) FILTER (NOT overdrawn) OVER (PARTITION BY inventory_id ORDER BY time) AS run
    FROM (SELECT *, (unit_balance < 0 OR gross_balance < 0) IS TRUE AS overdrawn FROM ({_ENTRIES}))
), runs AS (
    SELECT inventory_id, min(time) AS start_time, last(next_time ORDER BY time) AS end_time, count(*) AS entries,
           min(unit_balance) AS lowest_units, min(gross_balance) AS lowest_gross
    FROM card WHERE overdrawn GROUP BY inventory_id, run
)
SELECT runs.*, CASE is_count WHEN true THEN 'count' WHEN false THEN 'movement' END AS ended_by
FROM runs LEFT JOIN card ON runs.inventory_id = card.inventory_id AND end_time = card.time"""

RECOUNT_VARIANCE = f"""
SELECT c.inventory_id, c.time, p.time AS previous_time, count(m.time) AS move_count,
       (p.number_of_unit + coalesce(sum(quantity_change_unit), 0))::DECIMAL(18,1) AS book_units,
       (p.gross_weight + coalesce(sum(quantity_change_gross_weight), 0))::DECIMAL(18,2) AS book_gross,
       (c.number_of_unit - book_units)::DECIMAL(18,1) AS unit_variance,
       (c.gross_weight - book_gross)::DECIMAL(18,2) AS gross_variance
FROM ({_COUNTS}) c ASOF JOIN ({_COUNTS}) p ON c.inventory_id = p.inventory_id AND c.time > p.time
LEFT JOIN stock_moves m ON lower(m.inventory_id) = c.inventory_id AND m.time > p.time AND m.time <= c.time
GROUP BY 1, 2, 3, p.number_of_unit, p.gross_weight, c.number_of_unit, c.gross_weight"""

PAST_ENTRIES = f"FROM ({_ENTRIES}) WHERE time < DATE '{REPORT_DATE}'"

# PAST_ENTRIES with imputed weights for unit-only movements, plus a final zero-balance entry for each closed item.
PHYSICAL_ENTRIES = f"""
WITH past AS ({PAST_ENTRIES}), entries AS (
    SELECT inventory_id, time, 0 AS step, internal_cansku, status, is_count, unit_balance, gross_balance,
           if(unit_weight IS NOT NULL AND unit_balance = 0, 0,
              net_balance + coalesce(round_even((100 * unweighed)::BIGINT * unit_weight, 0)::BIGINT, 0) * 0.01)
           AS net_balance
    FROM past
    UNION ALL
    SELECT inventory_id, time, 1, internal_cansku, status, true, 0, 0, 0 FROM past
    QUALIFY status = 'closed' AND time = max(time) OVER (PARTITION BY inventory_id)
)
SELECT *, lead(time) OVER (PARTITION BY inventory_id ORDER BY time, step) AS next_time,
       CASE WHEN status IN ('active', 'closed') THEN 'on-site' WHEN status = 'outsidelp' THEN 'off-site'
            ELSE 'unknown' END AS site
FROM entries"""


def normalize_barcode(column: str) -> str:
    """Build SQL that zero-pads a barcode to 14 digits, lowercases other text, and maps empty strings to null."""
    return f"""if(regexp_full_match(trim({column}), '[0-9]{{1,14}}'), lpad(trim({column}), 14, '0'),
                  nullif(lower({column}), ''))"""


def periods(group_key: str, grain: str) -> str:
    """Build the CTEs ``periods`` (a date spine per key) and ``closing`` (entries in effect at each period end)."""
    end_date = f"DATE '{REPORT_DATE}'"
    return f"""
    periods AS (
        SELECT {group_key}, unnest(range(date_trunc('{grain}', min(time)), {end_date}, INTERVAL 1 {grain}))::DATE AS period
        FROM card GROUP BY {group_key}
    ), closing AS (
        SELECT *, unnest(range(date_trunc('{grain}', time), date_trunc('{grain}', least(next_time, {end_date})),
                               INTERVAL 1 {grain}))::DATE AS period
        FROM card
    )"""


MONTHLY_STOCK_ROLLFORWARD = f"""
WITH card AS ({PAST_ENTRIES} AND internal_cansku IS NOT NULL), {periods("internal_cansku", "month")},
held AS (SELECT internal_cansku, period, sum(unit_balance) AS units, sum(net_balance) AS net FROM closing GROUP BY ALL),
moved AS (
    SELECT internal_cansku, date_trunc('month', time)::DATE AS period,
           sum(greatest(unit_change, 0)) AS added, -sum(least(unit_change, 0)) AS taken
    FROM card GROUP BY ALL
)
SELECT internal_cansku, period AS month_start, coalesce(lag(units) OVER months, 0)::DECIMAL(18,1) AS opening_units,
       coalesce(added, 0)::DECIMAL(18,1) AS units_in, coalesce(taken, 0)::DECIMAL(18,1) AS units_out,
       (coalesce(units, 0) - opening_units - units_in + units_out)::DECIMAL(18,1) AS units_counted,
       coalesce(units, 0)::DECIMAL(18,1) AS closing_units,
       coalesce(lag(net) OVER months, 0)::DECIMAL(18,2) AS opening_net, coalesce(net, 0)::DECIMAL(18,2) AS closing_net
FROM periods LEFT JOIN held USING (internal_cansku, period) LEFT JOIN moved USING (internal_cansku, period)
WINDOW months AS (PARTITION BY internal_cansku ORDER BY period)"""

DAILY_LOCATION_BALANCE = f"""
WITH card AS ({PAST_ENTRIES}), {periods("location", "day")}
SELECT p.location, p.period AS balance_date, count(*) FILTER (net_balance > 0) AS item_count,
       coalesce(sum(unit_balance), 0)::DECIMAL(18,1) AS quantity_unit,
       coalesce(sum(net_balance), 0)::DECIMAL(18,2) AS net_weight
FROM periods p LEFT JOIN closing c ON p.location IS NOT DISTINCT FROM c.location AND p.period = c.period
GROUP BY ALL"""


def _build_flow_columns(measure: str) -> str:
    current_col = f"now_{measure}"
    previous_col = f"before_{measure}"
    return f"""
    if({previous_col} IS NULL, {current_col}, 0) AS produced_{measure},
    if(is_count, 0, greatest({current_col} - {previous_col}, 0)) AS received_{measure},
    if(is_count, 0, greatest({previous_col} - {current_col}, 0)) AS withdrawn_{measure}"""


def _build_declared_columns(measure: str, sql_type: str) -> str:
    def build_sum(name: str) -> str:
        return f"coalesce(sum({name}_{measure}), 0)"

    opening = f"lag({build_sum('now')}, 1, 0) OVER (PARTITION BY inventory_class, site ORDER BY period)"
    net_flow = (
        f"{build_sum('produced')} + {build_sum('received')} - {build_sum('withdrawn')}"
    )
    metrics = {
        "opening": opening,
        **{name: build_sum(name) for name in ("produced", "received", "withdrawn")},
        "adjusted": f"{build_sum('now')} - {opening} - ({net_flow})",
        "closing": build_sum("now"),
    }
    return ", ".join(
        f"({expr})::{sql_type} AS {name}_{measure}" for name, expr in metrics.items()
    )


SKU_CLASSES = f"""
SELECT internal_cansku, arg_min(tier, list_position(['labelled', 'packaged', 'bulk'], tier)) AS tier
FROM ({TIER_SKUS}) GROUP BY 1"""

REGULATORY_STOCK_RETURN = f"""
WITH classes AS ({SKU_CLASSES}), card AS (
    SELECT e.*, coalesce(tier, 'unclassified') AS inventory_class,
           coalesce(unit_balance, 0) AS now_units, lag(now_units) OVER earlier AS before_units,
           coalesce(net_balance, 0) AS now_net, lag(now_net) OVER earlier AS before_net
    FROM ({PHYSICAL_ENTRIES}) e LEFT JOIN classes USING (internal_cansku)
    WINDOW earlier AS (PARTITION BY inventory_id ORDER BY time, step)
    UNION ALL BY NAME
    SELECT 'labelled' AS inventory_class, 'on-site' AS site, ({SHIP_DATE})::TIMESTAMP AS time, quantity_unit AS shipped
    FROM shipments WHERE lower(status) = 'shipped' AND {SHIP_DATE} < DATE '{REPORT_DATE}'
), {periods("inventory_class, site", "month")},
figures AS (
    SELECT inventory_class, site, date_trunc('month', time)::DATE AS period, shipped,
           {_build_flow_columns("units")}, {_build_flow_columns("net")}
    FROM card
    UNION ALL BY NAME
    SELECT inventory_class, site, period, now_units, now_net, unit_balance < 0 OR gross_balance < 0 AS overdrawn
    FROM closing
)
SELECT period AS month_start, inventory_class, site,
       {_build_declared_columns("units", "DECIMAL(18,1)")}, {_build_declared_columns("net", "DECIMAL(18,2)")},
       coalesce(sum(shipped), 0)::DECIMAL(18,1) AS shipped_units,
       if(inventory_class = 'labelled' AND site = 'on-site', coalesce(sum(withdrawn_units), 0) - shipped_units, NULL)
       ::DECIMAL(18,1) AS unshipped_units,
       count(*) FILTER (now_net > 0) AS closing_items, count(*) FILTER (overdrawn) AS overdrawn_items
FROM periods LEFT JOIN figures USING (inventory_class, site, period) GROUP BY period, inventory_class, site"""

SHIPMENT_RECONCILIATION = f"""
WITH reasons AS (
    SELECT lower(inventory_id) AS inventory_id, time, lower(reason) AS reason FROM move_reasons
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY lower(inventory_id), time)
), booked AS (
    SELECT (SELECT max({normalize_barcode("productgtin")}) FROM customer_skus c
            WHERE lower(c.customersku) = lower(s.customersku)) AS productgtin,
           {SHIP_DATE} AS day, quantity_unit AS shipped, NULL AS sold
    FROM shipments s WHERE lower(status) = 'shipped'
    UNION ALL
    SELECT (SELECT max({normalize_barcode("gtin")}) FROM product_map WHERE cansku_labelled = internal_cansku),
           time::DATE, NULL, -unit_change
    FROM ({STOCK_CARD}) JOIN reasons USING (inventory_id, time) WHERE unit_change < 0 AND reason = 'sale'
)
SELECT productgtin, date_trunc('month', day)::DATE AS month_start,
       coalesce(sum(shipped), 0)::DECIMAL(18,1) AS shipped_units, coalesce(sum(sold), 0)::DECIMAL(18,1) AS sold_units,
       (shipped_units - sold_units)::DECIMAL(18,1) AS unbooked_units
FROM booked GROUP BY 1, 2"""

LATEST_STOCK = live_stock(f"({LATEST_COUNTS})")
STOCK_POSITION_LATEST_COUNT = f"""
SELECT inventory_id, time AS count_time, internal_cansku, {_BALANCE_COLUMNS} FROM ({LATEST_STOCK})"""

_LAST_YEAR = [
    f"(FROM {table} WHERE time < DATE '{YEAR_START}')"
    for table in ("stock_log", "stock_moves")
]
STOCK_POSITION_AS_OF = f"""
SELECT inventory_id, internal_cansku, location, {_BALANCE_COLUMNS} FROM ({live_stock(*_LAST_YEAR, YEAR_END)})"""


def _aggregate_by_id(position_sql: str, prefix: str) -> str:
    return f"""
    SELECT lower(inventory_id) AS inventory_id, max(status_rt) AS {prefix}_status,
           sum(unit_rt)::DECIMAL(18,1) AS {prefix}_units, sum(net_weight_rt)::DECIMAL(18,2) AS {prefix}_net
    FROM ({position_sql}) WHERE inventory_id IS NOT NULL GROUP BY 1"""


STOCK_POSITION_CHANGES = f"""
SELECT inventory_id, if(old_status IS NULL, 'added', if(new_status IS NULL, 'removed', 'changed')) AS change_type,
       old_status, new_status, old_units, new_units, old_net, new_net
FROM ({_aggregate_by_id(STOCK_POSITION_AS_OF, "old")}) FULL JOIN ({_aggregate_by_id(LIVE_STOCK, "new")})
USING (inventory_id)
WHERE old_status IS DISTINCT FROM new_status OR old_units IS DISTINCT FROM new_units
   OR old_net IS DISTINCT FROM new_net"""
