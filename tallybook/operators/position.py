"""Live balances and statuses of stock and supply items, and the item-level reports.

Each step is a projection or a filter, so Spark computes a position with one join followed by one stage.
Rules are evaluated in order and the first match applies. A comparison with null never matches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, isnotnull, lit, when

from tallybook.functions.columns import prevent_inlining
from tallybook.functions.dates import day_of, days_until, pack_date
from tallybook.functions.quantities import grams, null_to_zero, units
from tallybook.functions.text import fold
from tallybook.operators.ledger import (
    ITEM_KEY,
    STOCK,
    DELTA_SUM_COLUMNS,
    SUPPLY,
    Ledger,
    OpeningCounts,
    timed_totals,
    with_item_key,
)
from tallybook.scale.joins import lookup
from tallybook.schemas import PUBLISHED_SCHEMAS, SUPERSEDED_COLUMNS

# Normalized values of the log statuses and calculation methods entered by staff.
ACTIVE = "active"
HELD_OUTSIDE = "outsidelp"
CLOSED = "closed"
DISCRETE, WEIGHED = "net", "gross"

# Live statuses shown in the reports. The last two apply to supplies only.
IN_VAULT = "in-vault"
EMPTIED = "outside-vault"
OUTSIDE_AVAILABLE = "outside-LP available"
OUTSIDE_DEPLETED = "outside-LP depleted"
OUTSIDE_ERROR = "outside-LP error"
BALANCE_ERROR = "error_unit/weight"
PACK_DATE_ERROR = "error_POD"
SUPPLY_OUTSIDE = "outside-LP"
SUPPLY_ERROR = "error"

STOCK_ERRORS = (BALANCE_ERROR, PACK_DATE_ERROR, OUTSIDE_ERROR)

# An item is idle once it has not moved for more than this many calendar days.
IDLE_DAYS = 31

# Maps each report column to its source column in the position.
_REPORT_COLUMN_SOURCES = {
    "ncinventory_id": "nc_inventory_id",
    "product_status": "status_rt",
    "stage": "stage_rt",
    "quantity_unit": "unit_rt",
    "unit_name": "unit",
    "gross_weight": "gross_weight_rt",
    "net_weight": "net_weight_rt",
    "check_time": "real_time",
}


def is_open() -> Column:
    """Return whether a log row is not closed. A row with a null status is open and is reported as an error."""
    return ~fold("status").eqNullSafe(CLOSED)


def in_vault() -> Column:
    """Return whether a position row is on hand and has no errors."""
    return col("status_rt") == IN_VAULT


def filter_open_items(log: DataFrame) -> DataFrame:
    """Return the log rows that are not closed."""
    return log.filter(is_open())


def join_movement_totals(
    items: DataFrame, totals: DataFrame, ledger: Ledger = STOCK, skew_free: bool = False
) -> DataFrame:
    """Left join each item to its summed deltas and ``last_move_time``, which are null if it has no movements.

    Set ``skew_free`` if the log is known to have no hot keys, so the join can reuse the partitioning of freshly
    aggregated totals.
    """
    delta_sums = timed_totals(totals).selectExpr(
        f"{ledger.move_id} AS {ITEM_KEY}",
        *DELTA_SUM_COLUMNS,
        "real_time AS last_move_time",
    )
    if not skew_free:
        return lookup(with_item_key(items, ledger.log_id), delta_sums, ITEM_KEY).drop(
            ITEM_KEY
        )
    # Salt null ids to spread them across partitions. The uppercase prefix never matches a normalized id.
    join_key = coalesce(
        fold(ledger.log_id),
        expr("concat('NONE', hash(time, number_of_unit, gross_weight))"),
    )
    return (
        items.withColumn(ITEM_KEY, join_key)
        .join(delta_sums, ITEM_KEY, "left")
        .drop(ITEM_KEY)
    )


def add_unit_and_gross_balances(items: DataFrame) -> DataFrame:
    """Add live units and gross weight. A null delta is treated as 0, but a null count gives a null balance."""
    return items.withColumns(
        {
            "unit_rt": units(col("number_of_unit") + null_to_zero("unit_change")),
            "gross_weight_rt": grams(
                col("gross_weight") + null_to_zero("gross_weight_change")
            ),
        }
    )


def is_weighed(method_col: str = "calculation_method") -> Column:
    """Return true for weighed goods, false for discrete goods, and null for any other method."""
    return when(fold(method_col).isin(DISCRETE, WEIGHED), fold(method_col) == WEIGHED)


def compute_net_weight(
    weighed: Column,
    opening_net: Column,
    tare: Column,
    net_change: Column,
    gross_change: Column,
) -> Column:
    """Compute the net weight of a stock count after applying the given deltas.

    Discrete goods use net deltas and weighed goods use gross deltas. For weighed goods, a balance of exactly minus
    the tare means the container was removed with its contents, and gives 0. Any other negative balance gives null.
    """
    remaining = opening_net + gross_change
    return when(~weighed, opening_net + net_change).when(
        weighed, when(remaining == -tare, 0).when(remaining >= 0, remaining)
    )


def add_stock_net_weight(items: DataFrame) -> DataFrame:
    """Add the live net weight of stock items.

    A unit-only movement leaves the net weight unchanged; ``quality.find_unit_only_weight_drift``
    finds the affected items.
    """
    count_cols = is_weighed(), col("quantity_gram"), col("tare_weight")
    net = compute_net_weight(
        *count_cols, null_to_zero("net_weight_sum"), null_to_zero("gross_weight_change")
    )
    return items.withColumn("net_weight_rt", grams(net))


def add_supply_net_quantity(items: DataFrame) -> DataFrame:
    """Add the live quantity of supplies. Discrete goods use net deltas; all others use gross deltas with no tare."""
    is_discrete = fold("calculation_method") == DISCRETE
    delta = when(is_discrete, col("net_weight_sum")).otherwise(
        col("gross_weight_change")
    )
    return items.withColumn(
        "net_weight_rt", grams(col("quantity_gram_or_unit") + null_to_zero(delta))
    )


def add_last_activity(items: DataFrame) -> DataFrame:
    """Add the time of each item's count or last movement, unknown for an undated count, and its stage."""
    last_activity = when(isnotnull("time"), greatest("time", "last_move_time"))
    return items.withColumns({"real_time": last_activity, "stage_rt": col("stage")})


def add_stock_status(items: DataFrame) -> DataFrame:
    """Classify stock by location and remaining balance. Rows that match no rule are balance errors."""
    status = fold("status")
    method = fold("calculation_method")
    unit_count = col("unit_rt")
    net = col("net_weight_rt")
    is_discrete = method == DISCRETE
    tracked_weight = when(is_discrete, net).when(
        method == WEIGHED, col("gross_weight_rt")
    )
    on_site_status = when((unit_count >= 0) & (net > 0), IN_VAULT).when(
        (unit_count == 0) & (tracked_weight == 0), EMPTIED
    )
    off_site_status = (
        when(net > 0, OUTSIDE_AVAILABLE)
        .when(net == 0, OUTSIDE_DEPLETED)
        .when(net < 0, OUTSIDE_ERROR)
    )
    live_status = when(status == ACTIVE, on_site_status).when(
        (status == HELD_OUTSIDE) & is_discrete, off_site_status
    )
    return items.withColumn(
        "status_rt", prevent_inlining(coalesce(live_status, lit(BALANCE_ERROR)))
    )


def add_supply_status(items: DataFrame) -> DataFrame:
    """Classify supplies by location and remaining balance, ignoring unit counts."""
    status = fold("status")
    net = col("net_weight_rt")
    on_site_status = when(net > 0, IN_VAULT).when(
        (net <= 0) & (col("gross_weight_rt") == 0), EMPTIED
    )
    live_status = when(status == ACTIVE, on_site_status).when(
        (status == HELD_OUTSIDE) & (net > 0), SUPPLY_OUTSIDE
    )
    return items.withColumn("status_rt", coalesce(live_status, lit(SUPPLY_ERROR)))


def flag_future_pack_date(items: DataFrame, report_date: date) -> DataFrame:
    """Flag in-vault items whose pack date is after the report date."""
    has_future_pack_date = in_vault() & (
        pack_date(col("pack_on_date")) > lit(report_date)
    )
    return items.withColumn(
        "status_rt",
        when(has_future_pack_date, PACK_DATE_ERROR).otherwise(col("status_rt")),
    )


def drop_stale_empty(items: DataFrame, report_date: date) -> DataFrame:
    """Drop items that are both empty and idle. Items with a null last activity time are kept."""
    is_stale = (col("status_rt") == EMPTIED) & (
        days_until(report_date, day_of("real_time")) > IDLE_DAYS
    )
    return items.filter(~is_stale.eqNullSafe(True))


def select_position_columns(items: DataFrame, ledger: Ledger = STOCK) -> DataFrame:
    """Drop intermediate and superseded columns. Site-specific log columns pass through."""
    return items.drop(
        *SUPERSEDED_COLUMNS[ledger.name], *DELTA_SUM_COLUMNS, "last_move_time"
    )


def compute_stock_balances(
    log: DataFrame, totals: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Compute live units, weights and last activity for every open stock log row."""
    return add_last_activity(
        add_stock_net_weight(
            add_unit_and_gross_balances(
                join_movement_totals(filter_open_items(log), totals, STOCK, skew_free)
            )
        )
    )


def compute_supply_balances(
    log: DataFrame, totals: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Compute live units, quantity and last activity for every open supply log row."""
    items = join_movement_totals(filter_open_items(log), totals, SUPPLY, skew_free)
    return add_last_activity(
        add_supply_net_quantity(add_unit_and_gross_balances(items))
    )


def live_stock(
    log: DataFrame, totals: DataFrame, report_date: date, skew_free: bool = False
) -> DataFrame:
    """Compute the stock position from precomputed totals, keeping all log columns."""
    current_items = drop_stale_empty(
        add_stock_status(compute_stock_balances(log, totals, skew_free)), report_date
    )
    return flag_future_pack_date(current_items, report_date)


def compute_live_supplies(
    log: DataFrame, totals: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Compute the supply position from precomputed totals, keeping all log columns."""
    return add_supply_status(compute_supply_balances(log, totals, skew_free))


def stock_position(
    log: DataFrame, movements: DataFrame, report_date: date
) -> DataFrame:
    """Compute live units, weights and status for each open log row, excluding items that are empty and idle.

    The report date is used to age items and validate pack dates. It does not filter movements; for that, see
    ``snapshots.stock_position_as_of``.
    """
    opening_counts = OpeningCounts(log)
    return select_position_columns(
        live_stock(
            log, opening_counts.totals(movements), report_date, opening_counts.is_even
        )
    )


def supply_position(log: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute live units, quantity and status for each open supply log row, including idle items."""
    opening_counts = OpeningCounts(log, SUPPLY)
    return select_position_columns(
        compute_live_supplies(
            log, opening_counts.totals(movements), opening_counts.is_even
        ),
        SUPPLY,
    )


def _select_report_columns(position: DataFrame, report_name: str) -> DataFrame:
    columns = PUBLISHED_SCHEMAS[report_name].names
    return position.selectExpr(
        *[
            f"{_REPORT_COLUMN_SOURCES.get(column, column)} AS {column}"
            for column in columns
        ]
    )


def stock_report(position: DataFrame) -> DataFrame:
    """Project the stock position onto the published report schema."""
    return _select_report_columns(position, "stock_report")


def supply_report(position: DataFrame) -> DataFrame:
    """Project the supply position onto the published report schema."""
    return _select_report_columns(position, "supply_report")


def stock_errors(position: DataFrame) -> DataFrame:
    """Return items with an invalid balance or a future pack date.

    Overdrawn off-site stock is excluded; ``quality.diagnose_stock_errors`` includes it.
    """
    return _select_report_columns(
        position.filter(col("status_rt").isin(BALANCE_ERROR, PACK_DATE_ERROR)),
        "stock_errors",
    )
