"""Running aggregates over each key's ordered rows, with hot keys split into slices.

A window partitioned by key sends all of a key's rows to one task. This module first samples the data to
find hot keys and the split points that divide their rows into evenly sized slices. The window then runs
per key and slice. Values carried over from preceding slices come from a small summary table with one
row per slice. Sampling affects only partitioning: results are exact for any split points, and without
hot keys the plan is an ordinary window.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from tallybook.functions.columns import as_column
from tallybook.scale.sizing import (
    HOT_KEY_FRACTION,
    SLICES_PER_TASK,
    get_rows_per_task,
    get_shuffle_partitions,
)

# Bounds everything this module collects or broadcasts, regardless of data size.
MAX_SPLIT_POINTS = 65_536
SAMPLES_PER_SLICE = 20

# Temporary column: the index of a row's slice within its key.
SLICE_COLUMN = "_slice"
_IS_MARK = "_is_mark"


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """A cumulative aggregate over a key's rows. Ignores nulls, and is null until the first non-null value."""

    column: Column | str

    @abstractmethod
    def accumulate(self, value: Column | str) -> Column:
        """Return the window function that accumulates row values or slice summaries."""

    def summarize(self, position: Column, reverse: bool) -> Column:
        """Return the aggregate of a whole slice, to carry over to subsequent slices."""
        return self.accumulate(self.column)

    @abstractmethod
    def combine(self, carryover: Column, slice_value: Column) -> Column:
        """Merge the carryover from preceding slices with the running value within the current slice."""


class RunningSum(RunningAggregate):
    """Cumulative sum."""

    def accumulate(self, value: Column | str) -> Column:
        return F.sum(value)

    def combine(self, carryover: Column, slice_value: Column) -> Column:
        return coalesce(carryover + slice_value, carryover, slice_value)


class RunningMin(RunningAggregate):
    """Cumulative minimum."""

    def accumulate(self, value: Column | str) -> Column:
        return F.min(value)

    def combine(self, carryover: Column, slice_value: Column) -> Column:
        return least(carryover, slice_value)


class RunningLast(RunningAggregate):
    """Last non-null value in scan order."""

    def accumulate(self, value: Column | str) -> Column:
        return last(value, ignorenulls=True)

    def summarize(self, position: Column, reverse: bool) -> Column:
        last_by = min_by if reverse else max_by
        return last_by(self.column, when(isnotnull(self.column), position))

    def combine(self, carryover: Column, slice_value: Column) -> Column:
        return coalesce(slice_value, carryover)


class HotKeyPartitioner:
    """Range-partition a table's hot keys, using split points sampled from its source tables.

    The ``sources`` only need the ``key`` and ``order`` columns and roughly the table's distribution, so they
    may be its rows before a filter or aggregation. They are counted and then sampled, and should be cheap to
    read. The ``where`` filter applies only to the sample, so the count can be read from file footers.
    """

    def __init__(
        self,
        key: str,
        order: Sequence[str],
        *sources: DataFrame,
        where: Column | str = "true",
    ):
        self.key, self.order = key, list(order)
        self.hot_keys: list = []
        # Whether rows tied on key and order, which no split point can separate, cause skew on their own.
        self.has_heavy_ties = False

        spark = sources[0].sparkSession
        rows_per_task = get_rows_per_task(spark)
        row_count = reduce(DataFrame.union, [df.select() for df in sources]).count()
        if row_count <= rows_per_task:
            return
        rows_per_task = max(rows_per_task, row_count / get_shuffle_partitions(spark))
        rows_per_slice = max(
            rows_per_task / SLICES_PER_TASK, 2 * row_count / MAX_SPLIT_POINTS
        )
        hot_key_threshold = HOT_KEY_FRACTION * rows_per_task / rows_per_slice
        splits_df = (
            self._sample_cuts(sources, where, rows_per_slice)
            .filter(size("_cuts") >= hot_key_threshold)
            .withColumn(
                "_tied",
                size("_cuts") - size(array_distinct("_cuts.order"))
                >= hot_key_threshold,
            )
        )
        splits_arrow = splits_df.toArrow()
        if splits_arrow.num_rows:
            self.hot_keys = splits_arrow["_hot_key"].to_pylist()
            self.has_heavy_ties = any(splits_arrow["_tied"].to_pylist())
            self._most_cuts = max(len(points) for points in splits_arrow["_cuts"])
            self._cuts = spark.createDataFrame(splits_arrow, splits_df.schema).drop(
                "_tied"
            )

    def _sample_cuts(
        self, sources: Sequence[DataFrame], where: Column | str, rows_per_slice: float
    ) -> DataFrame:
        """Select every n-th sampled row of a key as a split point. Keys with fewer than n samples get none."""
        sample_rate = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
        split_cols = (
            col(self.key).alias("_hot_key"),
            self._position(spread_ties=True).alias("_cut"),
        )
        sample = reduce(
            DataFrame.union,
            [
                df.sample(sample_rate, seed=0).filter(where).select(*split_cols)
                for df in sources
            ],
        )
        return (
            sample.withColumn(
                "_place",
                row_number().over(Window.partitionBy("_hot_key").orderBy("_cut")),
            )
            .filter(col("_place") % math.ceil(sample_rate * rows_per_slice) == 0)
            .limit(MAX_SPLIT_POINTS)
            .groupBy("_hot_key")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )

    def _position(self, spread_ties: bool) -> Column:
        tiebreaker = spark_partition_id() if spread_ties else lit(0)
        return struct(struct(*self.order).alias("order"), tiebreaker.alias("origin"))

    @property
    def groups(self) -> list[str]:
        """The window partition columns for rows returned by ``cut``."""
        return [self.key, SLICE_COLUMN] if self.hot_keys else [self.key]

    def cut(self, rows: DataFrame, spread_ties: bool = False) -> DataFrame:
        """Assign each row a slice index by binary search over its key's split points.

        ``spread_ties`` distributes rows tied on the sort order across slices by input partition.
        Use it for rows that do not contribute to the running aggregates.
        """
        if not self.hot_keys or SLICE_COLUMN in rows.columns:
            return rows
        rows = rows.join(
            broadcast(self._cuts), col(self.key).eqNullSafe(col("_hot_key")), "left"
        )
        position = when(isnotnull("_cuts"), self._position(spread_ties))
        rows = rows.withColumns({"_position": position, SLICE_COLUMN: lit(0)})
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = col(SLICE_COLUMN) + (1 << bit)
            at_or_after_split = try_element_at("_cuts", candidate_slice) <= col(
                "_position"
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(at_or_after_split, candidate_slice).otherwise(col(SLICE_COLUMN)),
            )
        return rows.drop("_hot_key", "_cuts", "_position")

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of hot keys with their slice indexes. Spark pushes the filter down to the scan."""
        is_hot = col(self.key).isin([key for key in self.hot_keys if key is not None])
        if None in self.hot_keys:
            is_hot |= isnull(self.key)
        return self.cut(rows.filter(is_hot))

    def per_slice(self, hot_rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row of ``aggregates`` per slice of each hot key, with nulls for empty slices."""
        slices = self._cuts.select(
            "_hot_key", explode(sequence(lit(0), size("_cuts"))).alias("_hot_slice")
        )
        summaries = hot_rows.groupBy(*self.groups).agg(*aggregates)
        return slices.join(summaries, self._same_slice(), "left").select(
            col("_hot_key").alias(self.key),
            col("_hot_slice").alias(SLICE_COLUMN),
            *summaries.columns[2:],
        )

    def _same_slice(self) -> Column:
        return col(self.key).eqNullSafe(col("_hot_key")) & (
            col(SLICE_COLUMN) == col("_hot_slice")
        )

    def scan(
        self,
        rows: DataFrame,
        values: dict[str, RunningAggregate],
        *,
        exclusive: bool = False,
        reverse: bool = False,
        contributing: DataFrame | None = None,
    ) -> DataFrame:
        """Add one running aggregate column per entry in ``values``, up to and including the current row.

        ``exclusive`` excludes the current row, and ``reverse`` scans each key in descending order.
        ``contributing`` supplies the rows that hold all non-null values, if they are cheaper to read alone.
        The slice column stays in the result, so a subsequent scan needs no extra shuffle.
        """
        direction = desc if reverse else asc
        running_window = (
            Window.partitionBy(*self.groups)
            .orderBy(*map(direction, self.order))
            .rowsBetween(
                Window.unboundedPreceding, -1 if exclusive else Window.currentRow
            )
        )
        running_df = self.cut(rows).withColumns(
            {
                name: agg.accumulate(agg.column).over(running_window)
                for name, agg in values.items()
            }
        )
        if not self.hot_keys:
            return running_df

        summaries = self.per_slice(
            self.hot_rows(rows if contributing is None else contributing),
            *[
                agg.summarize(struct(*self.order), reverse).alias(name)
                for name, agg in values.items()
            ],
        )
        carryover_window = (
            Window.partitionBy(self.key)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = summaries.select(
            col(self.key).alias("_hot_key"),
            col(SLICE_COLUMN).alias("_hot_slice"),
            *[
                agg.accumulate(name).over(carryover_window).alias(f"_before_{name}")
                for name, agg in values.items()
            ],
        )
        combined_cols = {
            name: agg.combine(col(f"_before_{name}"), col(name)).cast(
                running_df.schema[name].dataType
            )
            for name, agg in values.items()
        }
        joined_df = running_df.join(broadcast(carryover_df), self._same_slice(), "left")
        return joined_df.withColumns(combined_cols).drop(*carryover_df.columns)


def running(
    rows: DataFrame, key: str, order: Sequence[str], values: dict[str, RunningAggregate]
) -> DataFrame:
    """Add the running aggregates in ``values`` to ``rows``, which should be cheap to read more than once."""
    return HotKeyPartitioner(key, order, rows).scan(rows, values).drop(SLICE_COLUMN)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    values: dict[str, RunningAggregate],
    later: bool = False,
    of_keys: Column | bool = True,
) -> DataFrame:
    """Add to each row the ``values`` aggregated over its key's strictly earlier (or ``later``) events.

    Equivalent to aggregating an inequality join, but in one sorted pass and without generating pairs. Rows
    and events with a null key or time are dropped, as are those whose key fails the ``of_keys`` filter. Both
    tables should be cheap to read more than once.
    """
    output_cols = [*rows.columns, *values]
    # On equal timestamps, rows must come before events in scan order.
    rows = rows.withColumn(_IS_MARK, lit(0))
    events = events.select(
        key,
        time_col,
        lit(-1 if later else 1).alias(_IS_MARK),
        *[as_column(agg.column).alias(name) for name, agg in values.items()],
    )
    values = {name: replace(agg, column=name) for name, agg in values.items()}
    is_joinable = isnotnull(key) & isnotnull(time_col) & of_keys
    partitioner = HotKeyPartitioner(
        key, [time_col, _IS_MARK], rows, events, where=is_joinable
    )

    events = events.filter(is_joinable)
    if partitioner.has_heavy_ties:
        agg_exprs = [agg.accumulate(name).alias(name) for name, agg in values.items()]
        events = events.groupBy(key, time_col, _IS_MARK).agg(*agg_exprs)
    union_df = partitioner.cut(
        rows.filter(is_joinable), spread_ties=partitioner.has_heavy_ties
    ).unionByName(partitioner.cut(events), allowMissingColumns=True)
    running_df = partitioner.scan(union_df, values, reverse=later, contributing=events)
    return running_df.filter(col(_IS_MARK) == 0).select(*output_cols)
