"""Ledger activity metrics. The approximate metrics scan the movements once and shuffle only small aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    month,
    percentile_approx,
    xxhash64,
    year,
)

from tallybook.functions.dates import day_of, month_of
from tallybook.functions.quantities import (
    from_hundredths,
    grams,
    sum_inflow,
    sum_outflow,
    to_hundredths,
    units,
)
from tallybook.functions.text import fold, normalize_column
from tallybook.operators.ledger import GROSS_DELTA, STOCK, UNIT_DELTA, Ledger
from tallybook.scale.joins import lookup
from tallybook.session import materialize

# 2 ** 15 HyperLogLog buckets give a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of movements that a task buffers in memory before aggregating them.
TALLY_ROWS = 1_000_000


def ledger_deltas(moves: DataFrame, ledger: Ledger) -> DataFrame:
    """Select a ledger's timestamped movements in the schema that ``daily_flow`` expects."""
    return moves.filter(isnotnull("time")).select(
        lit(ledger.name).alias("ledger"), "time", UNIT_DELTA, GROSS_DELTA
    )


def daily_flow(deltas: DataFrame) -> DataFrame:
    """Sum inbound and outbound units and gross weight by ledger and day. Accepts batch or streaming input."""
    unit_change = to_hundredths(UNIT_DELTA)
    gross_change = to_hundredths(GROSS_DELTA)
    return deltas.groupBy("ledger", day_of("time").alias("move_date")).agg(
        count("*").alias("move_count"),
        units(from_hundredths(sum_inflow(unit_change))).alias("units_in"),
        units(from_hundredths(sum_outflow(unit_change))).alias("units_out"),
        grams(from_hundredths(sum_inflow(gross_change))).alias("gross_in"),
        grams(from_hundredths(sum_outflow(gross_change))).alias("gross_out"),
    )


def approx_active_items(moves: DataFrame, ledger: Ledger = STOCK) -> DataFrame:
    """Estimate the number of distinct items that moved per month, per year and overall.

    Only the monthly HyperLogLog sketches are built from the movements; longer periods merge those sketches.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(fold(ledger.move_id)), SKETCH_BITS)
    monthly_sketches = (
        moves.filter(isnotnull(ledger.move_id) & isnotnull("time"))
        .groupBy(year("time").alias("year"), month("time").alias("month"))
        .agg(count("*").alias("moves"), sketch.alias("items"))
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy(lit(ledger.name).alias("ledger"), "period")
        .agg(
            F.sum("moves").alias("move_count"),
            hll_sketch_estimate(hll_union_agg("items")).alias("active_items"),
        )
    )


def approx_withdrawal_quantiles(moves: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of withdrawal size by gross weight. Each quantile is an observed value."""
    # The sketch stores doubles, which represent integer hundredths of a gram exactly.
    percentiles = percentile_approx(
        -to_hundredths(GROSS_DELTA), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    data_type = moves.schema[GROSS_DELTA].dataType
    estimates = [
        from_hundredths(percentiles[i]).cast(data_type).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    return (
        moves.filter(isnotnull("time") & (col(GROSS_DELTA) < 0))
        .groupBy(month_of("time").alias("month_start"))
        .agg(
            count("*").alias("withdrawals"),
            *estimates,
            F.max(F.abs(GROSS_DELTA)).alias("largest"),
        )
    )


def approx_busiest_items(
    moves: DataFrame, one_in: int = 1_000, tally_rows: int = TALLY_ROWS
) -> DataFrame:
    """Find each month's heavy hitters: all items with at least ``1 / one_in`` of its movements, none below half that.

    Each task aggregates one chunk of movements at a time and emits only the items that reach half the threshold
    within it (lossy counting). An estimate therefore undercounts by less than half the monthly threshold.
    """
    pruning_factor = 2 * one_in

    # The closure is serialized with the task, so executors do not need this package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            keys = ["month_start", "inventory_id"]
            counts = (
                pa.Table.from_batches(chunk)
                .group_by(keys, use_threads=False)
                .aggregate([([], "count_all")])
            )
            totals = counts.group_by("month_start", use_threads=False).aggregate(
                [("count_all", "sum")]
            )
            aligned_totals = totals["count_all_sum"].take(
                pc.index_in(counts["month_start"], totals["month_start"])
            )
            heavy_hitters = counts.filter(
                pc.greater_equal(
                    pc.multiply(counts["count_all"], pruning_factor), aligned_totals
                )
            )
            null_ids = pa.nulls(totals.num_rows, counts["inventory_id"].type)
            summary_rows = pa.table(
                [totals["month_start"], null_ids, totals["count_all_sum"]],
                schema=heavy_hitters.schema,
            )
            return (
                pa.concat_tables([heavy_hitters, summary_rows])
                .rename_columns([*keys, "moves"])
                .to_batches()
            )

        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= tally_rows:
                yield from aggregate_chunk(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from aggregate_chunk(buffer)

    # Rows with a null id hold the exact monthly totals.
    move_counts = materialize(
        moves.filter(isnotnull("inventory_id") & isnotnull("time"))
        .select(month_of("time").alias("month_start"), normalize_column("inventory_id"))
        .mapInArrow(
            aggregate_partition, "month_start date, inventory_id string, moves bigint"
        )
        .groupBy("month_start", "inventory_id")
        .agg(F.sum("moves").alias("estimated_moves"))
    )
    monthly_totals = move_counts.filter(isnull("inventory_id")).selectExpr(
        "month_start", "estimated_moves AS month_moves"
    )
    return (
        lookup(
            move_counts.filter(isnotnull("inventory_id")),
            monthly_totals,
            "month_start",
            how="inner",
        )
        .filter(col("estimated_moves") * pruning_factor >= col("month_moves"))
        .select("month_start", "inventory_id", "month_moves", "estimated_moves")
    )
