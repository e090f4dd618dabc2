"""Skew-aware joins, and detection of keys whose fan-out is too large to join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnotnull, xxhash64

from tallybook.scale.sizing import (
    HOT_KEY_FRACTION,
    SLICES_PER_TASK,
    get_rows_per_task,
    get_shuffle_partitions,
)

# Maximum number of keys that ``HotKeys`` salts. The rest are left to adaptive query execution (AQE).
MAX_SALTED_KEYS = 1_000
SALTS_PER_PARTITION = 4
SAMPLES_PER_TASK = 400
# Number of hash buckets in ``build_skewed_key_filter``, which bounds the filter regardless of data size.
KEY_CLASSES = 65_536
# Maximum number of 64-bit words in the ``likely_listed`` bitmap, regardless of data size.
BITMAP_WORDS = 262_144


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a lookup ``table`` with few rows per key.

    There is no broadcast hint, since every table here grows with the business. Spark broadcasts the table
    while it is under the session's threshold; above that it shuffles both sides, and AQE splits the
    skewed partitions.

    AQE only splits a join that reads both sides directly from a shuffle and whose partitioning is not
    reused, which rules out a table just aggregated on the join key. Joining on a hash of the keys gives the
    join its own shuffles and a single numeric sort key. The actual keys are then compared with two
    inequalities, because Spark would add an equality to the join key.
    """
    right_keys = [f"_table_{key}" for key in keys]
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})"]
    for key, right_key in zip(keys, right_keys):
        both_null = f" OR {key} IS NULL AND {right_key} IS NULL" if nulls_match else ""
        conditions.append(f"({key} <= {right_key} AND {key} >= {right_key}{both_null})")
    # Equal values have the same hash only if they have the same type.
    dtypes = dict(rows.dtypes)
    right_df = table.selectExpr(
        *[
            f"CAST({key} AS {dtypes[key]}) AS {right_key}"
            for key, right_key in zip(keys, right_keys)
        ],
        *[f"`{name}`" for name in table.columns if name not in keys],
    )
    return rows.join(right_df, expr(" AND ".join(conditions)), how).drop(*right_keys)


def likely_listed(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Prefilter ``rows`` to those whose keys may be in ``table``, so a join need not shuffle the rest.

    Uses a single-hash Bloom filter of bounded size. There are no false negatives, and the false positive
    rate is about 6% per million keys in ``table``.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = table.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0"),
        "semi",
    )


def _build_hash_predicate(key: str, hashes: Iterable[int]) -> str:
    """Build a SQL predicate that matches keys by hash, which works for nulls and any data type."""
    return f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


class HotKeys:
    """Detect the hot keys of a large table by sampling, and salt them in joins.

    AQE uses compressed partition sizes, so it detects skew late. For the largest tables, an extra scan of
    the key column is worth the cost. Sampling affects only partitioning, never the result.
    If per-key counts already exist, pass that table as ``rows`` and its count column as ``counted_in``.
    """

    def __init__(
        self, rows: DataFrame, key: str, spread_by: str, counted_in: str | None = None
    ):
        self.key, self.spread_by = key, spread_by
        rows_per_task = get_rows_per_task(rows.sparkSession)
        key_hash = xxhash64(key).alias("hashed")
        if counted_in:
            tasks_per_key = rows.select(
                key_hash, (col(counted_in) / rows_per_task).alias("tasks")
            )
        else:
            sample_rate = min(1.0, SAMPLES_PER_TASK / rows_per_task)
            tasks_per_key = (
                rows.sample(sample_rate, seed=0)
                .groupBy(key_hash)
                .agg(expr(f"count(*) / {sample_rate * rows_per_task} AS tasks"))
            )
        max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        hot_keys_df = (
            tasks_per_key.filter(f"tasks > {HOT_KEY_FRACTION}")
            .orderBy(desc("tasks"))
            .limit(MAX_SALTED_KEYS)
            .selectExpr(
                "hashed",
                f"least(ceil(tasks * {SLICES_PER_TASK}), {max_salts}) AS salts",
            )
        )
        self.salts = {row.hashed: int(row.salts) for row in hot_keys_df.collect()}

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Run ``lookup`` with hot keys salted, replicating their rows in ``table`` once per salt."""
        if not self.salts:
            return lookup(rows, table, self.key, how=how)
        map_entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.salts.items()
        )
        num_salts = f"if({_build_hash_predicate(self.key, self.salts)}, map({map_entries})[xxhash64({self.key})], 1)"
        salted_df = rows.selectExpr(
            "*",
            f"pmod(hash({self.spread_by}, spark_partition_id()), {num_salts}) AS _salt",
        )
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return lookup(salted_df, replicated_df, self.key, "_salt", how=how).drop(
            "_salt"
        )

    def join_apart(self, rows: DataFrame, table: DataFrame) -> list[DataFrame]:
        """Return an inner join as DataFrames with disjoint keys, each to be grouped by key.

        ``table`` must have few rows per key. The few matches for hot keys are broadcast, so hot rows are not
        shuffled. Other rows are shuffled once, without a sort, and can be grouped without another shuffle.
        """
        if len(self.salts) >= MAX_SALTED_KEYS:
            return [self.lookup(rows, table.hint("shuffle_hash"), "inner")]
        if not self.salts:
            return [rows.join(table.hint("shuffle_hash"), self.key)]
        is_hot = expr(_build_hash_predicate(self.key, self.salts))
        return [
            rows.filter(~is_hot).join(table.hint("shuffle_hash"), self.key),
            rows.filter(is_hot).join(broadcast(table.filter(is_hot)), self.key),
        ]


def build_skewed_key_filter(table: DataFrame, key: str, limit: int) -> Column | None:
    """Build a filter for keys with more than ``limit`` rows in ``table``, which would fan out a join.

    Returns None if there are none. Matching is by hash bucket, so each skewed key also admits one in ``KEY_CLASSES``
    other keys. With several times more skewed keys than buckets, nearly all would match, so the filter accepts all.
    """
    max_keys = 4 * KEY_CLASSES
    skewed_keys_df = (
        table.filter(isnotnull(key))
        .groupBy(xxhash64(key))
        .count()
        .filter(f"count > {limit}")
    )
    hashes = skewed_keys_df.limit(max_keys).toArrow().column(0).to_pylist()
    if not hashes:
        return None
    buckets = ", ".join({str(key_hash % KEY_CLASSES) for key_hash in hashes})
    return expr(
        f"pmod(xxhash64({key}), {KEY_CLASSES}) IN ({buckets})"
        if len(hashes) < max_keys
        else "true"
    )
