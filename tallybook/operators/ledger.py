"""Ledger logic shared by stock and supplies: opening counts plus subsequent movements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from tallybook.functions.quantities import from_hundredths, grams, to_hundredths
from tallybook.functions.text import fold, greatest_text
from tallybook.scale.joins import HotKeys, build_skewed_key_filter, lookup
from tallybook.scale.running import RunningMin, RunningSum, as_of_join
from tallybook.schemas import INPUT_SCHEMAS
from tallybook.session import run_concurrently, materialize

# Internal join key: the normalized item id.
ITEM_KEY = "item"

UNIT_DELTA = "quantity_change_unit"
NET_DELTA = "quantity_change_net_weight"
GROSS_DELTA = "quantity_change_gross_weight"
DELTAS = (UNIT_DELTA, NET_DELTA, GROSS_DELTA)

# Maps each movement totals column to the delta column it sums.
DELTA_SUM_COLUMNS = {
    "unit_change": UNIT_DELTA,
    "gross_weight_change": GROSS_DELTA,
    "net_weight_sum": NET_DELTA,
}

# Maximum join fan-out per movement. Items with more counts than this use an as-of join instead.
MAX_JOINED_COUNTS = 8


class Ledger(NamedTuple):
    """The names of a count log and a movements table, and the item id column in each."""

    name: str
    log: str
    moves: str
    log_id: str
    move_id: str
    move_labels: tuple[str, ...] = ()


STOCK = Ledger("stock", "stock_log", "stock_moves", "inventory_id", "inventory_id")
SUPPLY = Ledger(
    "supply",
    "supply_log",
    "supply_moves",
    "nc_inventory_id",
    "ncinventory_id",
    ("stage_change",),
)
LEDGERS = (STOCK, SUPPLY)


def union_ledger_reports(
    spark: SparkSession, build_report: Callable[[Ledger], DataFrame]
) -> DataFrame:
    """Build the same report for the stock and supply ledgers and union the results."""
    stock, supply = run_concurrently(
        spark, [partial(build_report, ledger) for ledger in LEDGERS]
    )
    return stock.unionByName(supply, allowMissingColumns=True)


def item_join_key(id_column: str = STOCK.log_id) -> Column:
    """Return the normalized item id used to join counts and movements."""
    return fold(id_column).alias(ITEM_KEY)


def with_item_key(df: DataFrame, id_column: str = STOCK.log_id) -> DataFrame:
    """Add the ``item`` join key column."""
    return df.withColumn(ITEM_KEY, fold(id_column))


def find_hot_items(moves: DataFrame) -> HotKeys:
    """Find the hot keys: items with a large share of the rows in ``moves``, which must have an ``item`` column."""
    return HotKeys(moves, ITEM_KEY, spread_by="time")


def salted_join_items(
    moves: DataFrame, items: DataFrame, how: str = "left"
) -> DataFrame:
    """Join movements to a table with one row per ``item``, salting hot keys to spread them across tasks."""
    return find_hot_items(moves).lookup(moves, items, how)


def filter_by_items(
    df: DataFrame, items: DataFrame, id_column: str = STOCK.log_id
) -> DataFrame:
    """Keep the rows whose item is in ``items``, which must be distinct."""
    return lookup(
        with_item_key(df, id_column), items.select(ITEM_KEY), ITEM_KEY, how="semi"
    ).drop(ITEM_KEY)


def filter_moves_by_items(
    moves: DataFrame, items: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Like ``filter_by_items``, but use a salted join suited to a full movements table."""
    return salted_join_items(
        with_item_key(moves, ledger.move_id), items.select(ITEM_KEY), how="semi"
    ).drop(ITEM_KEY)


def filter_recounted_items(
    log: DataFrame, moves: DataFrame, ledger: Ledger = STOCK
) -> tuple[DataFrame, DataFrame]:
    """Return the log rows and movements of items with multiple timestamped log rows, usually a small subset."""
    counts_per_item = log.groupBy(item_join_key(ledger.log_id)).agg(
        count("time").alias("counts")
    )
    recounted_items = materialize(counts_per_item.filter("counts > 1"))
    return filter_by_items(log, recounted_items, ledger.log_id), materialize(
        filter_moves_by_items(moves, recounted_items, ledger)
    )


def _join_counts_as_of(
    moves: DataFrame, counts: DataFrame, item_filter: Column | bool = True
) -> DataFrame:
    running_aggs = {
        "earlier_counts": RunningSum(lit(1)),
        "start_time": RunningMin("time"),
    }
    return as_of_join(
        moves, counts, ITEM_KEY, "time", running_aggs, of_keys=item_filter
    ).filter(isnotnull("earlier_counts"))


def moves_after_opening(
    moves: DataFrame, log: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Keep the movements that are strictly later than a count of their item, regardless of the count's status.

    Adds ``item``, ``earlier_counts`` (the number of log rows before the movement) and ``start_time`` (the time of
    the first). Movements with a null time or an unknown id are dropped; future-dated movements are kept.
    """
    return _join_counts_as_of(
        with_item_key(moves, ledger.move_id), with_item_key(log, ledger.log_id)
    )


def _sum_deltas(times: Column | int = 1) -> list[Column]:
    return [
        grams(from_hundredths(F.sum(to_hundredths(delta) * times))).alias(name)
        for name, delta in DELTA_SUM_COLUMNS.items()
    ]


class OpeningCounts:
    """The count timestamps of each item in a log, reusable for aggregating any number of movement batches.

    Most items have only a few counts, so their movements are joined to the counts and aggregated directly.
    For items with many counts, that join would have unbounded fan-out. They use a sort-based as-of join
    instead, which gives each movement the number of preceding counts.

    Set ``in_bulk`` for a full ledger rather than a small batch: no movement is shuffled twice or sorted for the
    join, and movements with hot keys are aggregated map-side, at the cost of one extra scan of the movements.
    """

    def __init__(self, log: DataFrame, ledger: Ledger = STOCK, in_bulk: bool = False):
        self.ledger, self.in_bulk = ledger, in_bulk
        self._rows = log.select(item_join_key(ledger.log_id), "time")
        self._counts = self._rows.filter(isnotnull("time"))

    @cached_property
    def _often_counted(self) -> Column | None:
        return build_skewed_key_filter(self._rows, ITEM_KEY, MAX_JOINED_COUNTS)

    @property
    def is_even(self) -> bool:
        """Whether the log is free of skew, meaning no id has more than a few rows."""
        return self._often_counted is None

    def _counted(self, moves: DataFrame) -> list[DataFrame]:
        """Join movements to counts so that each movement's ``earlier_counts`` sums to the number of prior counts.

        The returned DataFrames cover disjoint sets of items.
        """
        moves = with_item_key(moves, self.ledger.move_id)
        hot_keys, has_many_counts = run_concurrently(
            moves.sparkSession,
            [lambda: find_hot_items(moves), lambda: self._often_counted],
        )
        counts = self._counts.selectExpr(
            ITEM_KEY, "1L AS earlier_counts", "time AS start_time"
        )

        def join_earlier_counts(item_filter: Column) -> list[DataFrame]:
            join_inputs = moves.filter(item_filter), counts.filter(item_filter)
            parts = (
                hot_keys.join_apart(*join_inputs)
                if self.in_bulk
                else [hot_keys.lookup(*join_inputs, how="inner")]
            )
            return [part.filter("time > start_time") for part in parts]

        if has_many_counts is None:
            return join_earlier_counts(lit(True))
        parts = [
            *join_earlier_counts(~has_many_counts),
            _join_counts_as_of(moves, self._counts, has_many_counts),
        ]
        return parts if self.in_bulk else [reduce(DataFrame.unionByName, parts)]

    def totals(self, moves: DataFrame, per: Sequence[Column | str] = ()) -> DataFrame:
        """Return the summed deltas and their time range, grouped by lower-cased id and any keys in ``per``."""
        totals = [
            part.groupBy(col(ITEM_KEY).alias(self.ledger.move_id), *per).agg(
                *_sum_deltas(times=col("earlier_counts")),
                F.min("start_time").alias("start_time"),
                F.max("time").alias("real_time"),
            )
            for part in self._counted(moves)
        ]
        return reduce(DataFrame.union, totals)

    def labelled_totals(self, moves: DataFrame) -> DataFrame:
        """Return ``totals`` with the maximum value of each of the ledger's movement label columns.

        Spark uses a sort-based aggregate for the maximum of a string, so movements are pre-aggregated by label.
        """
        labels = self.ledger.move_labels
        return (
            combine_totals(self.totals(moves, labels), self.ledger)
            if labels
            else self.totals(moves)
        )


def move_totals(
    moves: DataFrame, log: DataFrame, ledger: Ledger = STOCK, in_bulk: bool = False
) -> DataFrame:
    """Sum each item's movements since its opening count, returning one row per lower-cased id.

    A movement counts once for every earlier log row of its id, closed rows included, so a recount or a
    duplicate row inflates the totals. ``quality.find_duplicate_log_ids`` measures the overcount, and
    ``snapshots.compute_latest_count_balances`` avoids it.
    """
    return OpeningCounts(log, ledger, in_bulk).labelled_totals(moves)


def combine_totals(parts: DataFrame, ledger: Ledger = STOCK) -> DataFrame:
    """Merge each item's partial totals from disjoint sets of movements, all computed against the same log."""
    return parts.groupBy(ledger.move_id).agg(
        *[grams(F.sum(name)).alias(name) for name in DELTA_SUM_COLUMNS],
        F.min("start_time").alias("start_time"),
        F.max("real_time").alias("real_time"),
        *map(greatest_text, ledger.move_labels),
    )


def timed_totals(totals: DataFrame) -> DataFrame:
    """Drop totals with a null start or end time. These only occur in totals from an external system."""
    return totals.filter(isnotnull("start_time") & isnotnull("real_time"))


def sortable_count(*fields: str, ledger: Ledger = STOCK) -> Column:
    """Build a sortable struct that includes ``time`` and ``fields``, where the latest count sorts highest.

    Ties on time are broken by the remaining columns in schema order, so the result does not depend on row
    order. Columns after the last of ``fields`` are omitted because they cannot affect the selected values.
    """
    columns = INPUT_SCHEMAS[ledger.log].names
    return struct(*columns[1 : max(map(columns.index, fields)) + 1])


def get_latest_counts(
    log: DataFrame, *fields: str, ledger: Ledger = STOCK
) -> DataFrame:
    """Return each item's latest count, regardless of status: lower-cased id, time and ``fields`` (default: all)."""
    fields = fields or INPUT_SCHEMAS[ledger.log].names[2:]
    return (
        log.filter(isnotnull(ledger.log_id))
        .groupBy(fold(ledger.log_id).alias(ledger.log_id))
        .agg(F.max(sortable_count(*fields, ledger=ledger)).alias("count"))
        .select(ledger.log_id, *[f"count.{name}" for name in ("time", *fields)])
    )


def totals_since_latest_count(
    moves: DataFrame, log: DataFrame, ledger: Ledger = STOCK
) -> DataFrame:
    """Sum the movements after each item's latest count, including each movement only once."""
    latest_count_times = log.groupBy(item_join_key(ledger.log_id)).agg(
        F.max("time").alias("start_time")
    )
    return (
        salted_join_items(
            with_item_key(moves, ledger.move_id), latest_count_times, how="inner"
        )
        .filter(col("time") > col("start_time"))
        .groupBy(col(ITEM_KEY).alias(ledger.move_id), "start_time")
        .agg(
            *_sum_deltas(),
            F.max("time").alias("real_time"),
            count("*").alias("moves"),
        )
    )
