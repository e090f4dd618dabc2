"""The stock card: a running balance per item, used by all time-series reports.

Unlike the position, the card resets the book balance at each recount and ignores movements with the same
timestamp as the recount. Log statuses are ignored.

The ledger is shuffled and sorted once. To handle skew, a hot item's events are split into time slices (see
``scale.running``). Each slice starts with a carried-forward balance, so it can be processed by a separate
task. All quantities are integer hundredths; see ``quantities.from_hundredths``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    rint,
    struct,
    when,
)

from tallybook.functions.dates import start_of_day
from tallybook.functions.quantities import null_to_zero, to_hundredths
from tallybook.operators.ledger import (
    GROSS_DELTA,
    ITEM_KEY,
    NET_DELTA,
    UNIT_DELTA,
    item_join_key,
    sortable_count,
)
from tallybook.operators.position import is_weighed, compute_net_weight
from tallybook.scale.running import SLICE_COLUMN, HotKeyPartitioner

_DELTAS = {
    "units": UNIT_DELTA,
    "net": NET_DELTA,
    "gross": GROSS_DELTA,
    "unweighed": f"if({NET_DELTA} IS NULL, {UNIT_DELTA}, NULL)",
}
_MOVEMENT_COLUMNS = (*_DELTAS, "moves")


class Balance(NamedTuple):
    """An item's on-hand quantities, in hundredths. A field is null if it cannot be derived from the item's count."""

    units: Column
    gross: Column
    net: Column

    @property
    def is_overdrawn(self) -> Column:
        """Whether the units or the gross weight are known to be negative."""
        return (least(self.units, self.gross) < 0).eqNullSafe(True)

    @property
    def is_stocked(self) -> Column:
        """Whether the net weight is known to be positive."""
        return (self.net > 0).eqNullSafe(True)


def _sum_movements() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MOVEMENT_COLUMNS]


def _build_carry_forward_events(
    events: DataFrame, partitioner: HotKeyPartitioner
) -> DataFrame:
    """Build an opening event with no timestamp for each later slice: the latest count and movement totals since."""
    hot_events = partitioner.hot_rows(events)
    slice_counts = partitioner.per_slice(
        hot_events.filter(isnotnull("count")), F.max("count").alias("count")
    )
    slice_totals = (
        hot_events.filter(isnotnull("moves"))
        .drop("count")
        .join(broadcast(slice_counts), partitioner.groups)
        .filter(isnull("count") | (col("time") > col("count.time")))
        .groupBy(*partitioner.groups)
        .agg(*_sum_movements())
    )
    since_count_window = Window.partitionBy(ITEM_KEY, "count.time").orderBy(
        SLICE_COLUMN
    )
    return (
        slice_counts.join(slice_totals, partitioner.groups, "left")
        .withColumn(
            "count",
            F.max("count").over(Window.partitionBy(ITEM_KEY).orderBy(SLICE_COLUMN)),
        )
        .withColumns(
            {name: F.sum(name).over(since_count_window) for name in _MOVEMENT_COLUMNS}
        )
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + 1)
    )


def _baseline(labels: tuple[str, ...]) -> Column:
    """Subtract the slice's running movement totals from a count. Adding later running totals gives the balance."""
    totals = {
        name: when(isnotnull("time"), col(f"{name}_by_now")).otherwise(0)
        for name in _DELTAS
    }
    weighed = is_weighed("count.calculation_method")
    unit_weight = to_hundredths("count.quantity_gram") / to_hundredths(
        "count.number_of_unit"
    )
    return struct(
        (to_hundredths("count.number_of_unit") - totals["units"]).alias("units"),
        (to_hundredths("count.gross_weight") - totals["gross"]).alias("gross"),
        (
            to_hundredths("count.quantity_gram")
            - when(weighed, totals["gross"]).otherwise(totals["net"])
        ).alias("net"),
        to_hundredths("count.tare_weight").alias("tare"),
        weighed.alias("weighed"),
        (-totals["unweighed"]).alias("unweighed"),
        when(~weighed & (col("count.number_of_unit") > 0), unit_weight).alias(
            "unit_weight"
        ),
        *[f"count.{name}" for name in labels],
    )


def _compute_balance(baseline: Column, moved_by: str) -> Balance:
    units, net, gross = (
        col(f"{name}_{moved_by}") for name in ("units", "net", "gross")
    )
    net_weight = compute_net_weight(
        baseline["weighed"], baseline["net"], baseline["tare"], net, gross
    )
    return Balance(baseline["units"] + units, baseline["gross"] + gross, net_weight)


def _compute_physical_balance(baseline: Column, moved_by: str) -> Balance:
    """Like ``_compute_balance``, but impute missing weights of discrete movements from the count's unit weight."""
    book_balance = _compute_balance(baseline, moved_by)
    unit_weight = baseline["unit_weight"]
    imputed_net = rint(
        (baseline["unweighed"] + col(f"unweighed_{moved_by}")) * unit_weight
    ).cast("bigint")
    is_depleted = isnotnull(unit_weight) & (book_balance.units == 0)
    return book_balance._replace(
        net=when(is_depleted, 0).otherwise(book_balance.net + null_to_zero(imputed_net))
    )


class StockCard:
    """Running balances, with one row in ``entries`` per item and event timestamp, from the item's first count on.

    An entry has the columns ``item``, ``time``, ``is_count``, ``is_new`` (the item's first entry), ``unit_change``
    and the ``labels`` of the latest count. ``balance`` and ``previous`` are the item's balances after and
    before the entry. If ``before`` is set, events on or after that date are excluded.
    """

    def __init__(
        self,
        log: DataFrame,
        moves: DataFrame,
        labels: tuple[str, ...] = (),
        before: date | None = None,
    ):
        counts = log.select(
            item_join_key(),
            "time",
            sortable_count("calculation_method", *labels).alias("count"),
        )
        deltas = [to_hundredths(delta).alias(name) for name, delta in _DELTAS.items()]
        changes = moves.select(item_join_key(), "time", *deltas, lit(1).alias("moves"))
        in_range = (
            isnotnull("time") if before is None else col("time") < start_of_day(before)
        )
        event_filter = isnotnull(ITEM_KEY) & in_range

        self.labels = labels
        self.slicing = HotKeyPartitioner(
            ITEM_KEY, ["time"], changes, counts, where=event_filter
        )
        events = changes.unionByName(counts, allowMissingColumns=True).filter(
            event_filter
        )
        self.entries = self._entries(self._paged(events), labels)
        self.balance = _compute_balance(col("baseline"), "by_now")
        self.previous = _compute_balance(col("previous_baseline"), "by_previous")

    def _paged(self, events: DataFrame) -> DataFrame:
        if not self.slicing.hot_keys:
            return events
        opening_events = _build_carry_forward_events(events, self.slicing)
        if self.slicing.has_heavy_ties:
            events = events.groupBy(ITEM_KEY, "time").agg(
                F.max("count").alias("count"), *_sum_movements()
            )
        return self.slicing.cut(events).unionByName(
            opening_events, allowMissingColumns=True
        )

    def _entries(self, events: DataFrame, labels: tuple[str, ...]) -> DataFrame:
        """Build entries in two window passes per slice: compute running totals, then forward-fill the latest count."""
        slice_window = Window.partitionBy(*self.slicing.groups).orderBy("time")
        # Deduplication keeps the last event per timestamp, so sort the highest-precedence count (if any) last.
        tiebreak_window = slice_window.orderBy("time", "count")
        running_window = tiebreak_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            f"{name}_by_now": F.sum(null_to_zero(name)).over(running_window)
            for name in _MOVEMENT_COLUMNS
        }
        events_with_totals = events.withColumns(
            {**running_totals, "next_time": lead("time").over(tiebreak_window)}
        )

        is_count = isnotnull("count")
        has_timestamp = isnotnull("time")
        count_cols = {
            "previous_baseline": _baseline(labels),
            "previous_count_time": col("count.time"),
            "moves_by_previous_count": when(
                has_timestamp, col("moves_by_now")
            ).otherwise(0),
        }
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_cols = {
            **{
                name: last(when(is_count, value), True).over(preceding_window)
                for name, value in count_cols.items()
            },
            **{
                f"{name}_by_previous": last(f"{name}_by_now").over(preceding_window)
                for name in _DELTAS
            },
        }
        return (
            events_with_totals.filter(~col("time").eqNullSafe(col("next_time")))
            .withColumns(previous_cols)
            .filter(has_timestamp & (is_count | isnotnull("previous_baseline")))
            .withColumn(
                "baseline",
                when(is_count, _baseline(labels)).otherwise(col("previous_baseline")),
            )
            .withColumns(
                {
                    "is_count": is_count,
                    "is_new": isnull("previous_baseline"),
                    "unit_change": when(is_count, 0).otherwise(
                        expr("units_by_now - units_by_previous")
                    ),
                    **{name: col(f"baseline.{name}") for name in labels},
                }
            )
        )

    def recounts(self) -> DataFrame:
        """Return each count after an item's first, with book values from the previous count and the movements since."""
        return self.entries.filter("is_count AND NOT is_new").selectExpr(
            "*",
            "moves_by_now - moves_by_previous_count AS move_count",
            "previous_baseline.units + units_by_now AS book_units",
            "previous_baseline.gross + gross_by_now AS book_gross",
        )

    def postings(
        self,
        get_holdings: Callable[[Balance], dict[str, Column]],
        physical: bool = False,
    ) -> DataFrame:
        """Convert entries to deltas of the ``get_holdings`` measures by label value, treating null holdings as 0.

        Each delta is the item's current holdings minus its previous holdings, so a cumulative sum gives the
        holdings at any time without finding each item's last entry per period. When a recount changes a
        label, a second row flagged ``is_release`` reverses the previous holdings under the old labels.

        With ``physical``, net weight is imputed for unit-only movements and is zero for an item with no units.
        """
        compute_balance = _compute_physical_balance if physical else _compute_balance
        new = get_holdings(compute_balance(col("baseline"), "by_now"))
        old = get_holdings(compute_balance(col("previous_baseline"), "by_previous"))
        old_labels = [col(f"previous_baseline.{label}") for label in self.labels]
        is_relabelled = ~col("is_new") & (struct(*old_labels) != struct(*self.labels))
        deltas = [
            (
                null_to_zero(new[name])
                - null_to_zero(when(~col("relabelled"), old[name]))
            ).alias(name)
            for name in new
        ]
        reversals = [(-null_to_zero(old[name])).alias(name) for name in new]
        posting_rows = array(
            struct(*self.labels, *deltas, lit(False).alias("is_release")),
            when(
                col("relabelled"),
                struct(*old_labels, *reversals, lit(True).alias("is_release")),
            ),
        )
        return (
            self.entries.withColumn("relabelled", is_relabelled)
            .withColumn("posting", explode(posting_rows))
            .filter(isnotnull("posting"))
            .select(ITEM_KEY, "time", "is_count", "is_new", "unit_change", "posting.*")
        )
