"""Build a globally sorted index of archived captures, ordered by URL key and time, using an external merge sort.

Each task sorts its captures into runs. The runs are range-partitioned into shards, and each shard's runs are merged
with a loser tree. A shard boundary may split one URL's captures, so a hot URL cannot produce an oversized shard.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallybook.llm.batches import Batches, lengths_to_offsets, value_counts
from tallybook.llm.frames import stored, unwrap_rows
from tallybook.llm.warc import format_utc_timestamp
from tallybook.scale.sizing import get_shuffle_partitions

# Together these limit the size of the collected key sample and of the broadcast shard bounds.
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 16
SHARDS_PER_PARTITION = 4
# Host, port, path and query of a URL, without the scheme, the user, a leading "www." and the fragment.
URL_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^/]*\]|[^/?#:]*)(:\d*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key such as ``org,example)/page?a=1&b=2``, so a site's URLs sort together.

    The key is lowercased, with query parameters sorted and default ports removed. Unparseable URLs are just
    lowercased, and null becomes an empty string.
    """
    url = lower(regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", "%20"))
    host, port, path, query = (
        regexp_extract(url, URL_PATTERN, group) for group in range(1, 5)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        ).otherwise(""),
    )
    return when(host != "", key).otherwise(url)


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs using a loser tree, with one comparison per level for each item.

    Each internal node stores the run that lost the comparison there. When the winning run advances, only the
    comparisons on its path to the root are repeated.
    """
    sentinel = object()
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, sentinel) for iterator in iterators]
    n_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        if heads[a] is sentinel or heads[b] is sentinel:
            return heads[b] is sentinel
        return heads[a] <= heads[b] if a < b else heads[a] < heads[b]

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_shard_bounds(entries: DataFrame, shard_rows: int) -> list[str]:
    """Sample boundary keys for evenly sized shards. Sampling affects only shard assignment, not the final order."""
    min_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(entries.sparkSession)
    n_rows = entries.count()
    sample_size = SAMPLES_PER_SHARD * min(
        MAX_SHARDS, max(min_shards, math.ceil(n_rows / shard_rows))
    )
    sample = entries.select("key").sample(
        min(1.0, sample_size / max(n_rows, 1)), seed=0
    )
    return sorted(sample.toArrow()["key"].to_pylist())[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]


def _build_sorted_runs(entries: DataFrame, run_rows: int) -> DataFrame:
    """Sort each task's entries into runs and split them by ``shard``, returning one row per resulting ``run``."""
    bounds = entries.sparkSession.sparkContext.broadcast(
        _sample_shard_bounds(entries, run_rows)
    )

    def sort_and_split(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.Table.from_batches(buffered_batches).sort_by("key")
        shards, sizes = value_counts(
            np.array(
                [
                    bisect.bisect_left(bounds.value, key)
                    for key in run["key"].to_pylist()
                ]
            )
        )
        shard_runs = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32),
            run.to_struct_array().combine_chunks(),
        )
        return pa.RecordBatch.from_pydict(
            {"shard": shards, "size": sizes, "run": shard_runs}
        )

    def generate_runs(batches: Batches) -> Batches:
        buffered_batches, n_rows = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            n_rows += batch.num_rows
            if n_rows >= run_rows:
                yield sort_and_split(buffered_batches)
                buffered_batches, n_rows = [], 0
        if n_rows:
            yield sort_and_split(buffered_batches)

    schema = StructType.fromDDL("shard bigint, size bigint").add(
        "run", ArrayType(entries.schema)
    )
    return entries.mapInArrow(generate_runs, schema)


def build_capture_index(records: DataFrame, shard_rows: int = 200_000) -> DataFrame:
    """Add each record's ``url_key`` and its zero-based ``position`` when ordered by URL key and ``captured_at``.

    ``records`` is the output of ``read_archives``, preferably without payloads. Captures of a URL in the same second
    are ordered by ``archive`` and ``offset``. Null URLs and timestamps sort first, and duplicate rows get
    consecutive positions. Each task holds about ``shard_rows`` captures in memory at a time.
    """
    key = url_key(col("row.url"))
    timestamp = coalesce(
        format_utc_timestamp(col("row.captured_at"), "yyyyMMddHHmmss"), lit("-")
    )
    tie_breakers = col("row.archive"), lpad(col("row.offset").cast("string"), 19, "0")
    entries = stored(
        records.select(struct("*").alias("row")).withColumn(
            "key", concat_ws(" ", key, timestamp, *tie_breakers)
        )
    )
    runs = stored(_build_sorted_runs(entries, shard_rows))
    shard_sizes = dict(sorted(runs.groupBy("shard").agg(F.sum("size")).collect()))
    shard_offsets = dict(
        zip(shard_sizes, itertools.accumulate(shard_sizes.values(), initial=0))
    )
    # Timestamps arrive in the session's time zone, and must be returned in UTC.
    utc_schema = to_arrow_schema(entries.schema)

    def merge_shard(shard: pa.Table) -> pa.Table:
        shard_runs = shard["run"].combine_chunks()
        captures = pa.Table.from_struct_array(shard_runs.flatten())
        keys = captures["key"].to_pylist()
        run_bounds = itertools.pairwise(
            lengths_to_offsets(shard_runs.value_lengths().to_numpy())
        )
        sort_indices = [
            index
            for _, index in merge_runs(
                [zip(keys[start:end], range(start, end)) for start, end in run_bounds]
            )
        ]
        positions = shard_offsets[shard["shard"][0].as_py()] + np.arange(
            len(sort_indices)
        )
        return (
            captures.take(sort_indices)
            .cast(utc_schema)
            .append_column("position", pa.array(positions))
        )

    merged = runs.groupBy("shard").applyInArrow(
        merge_shard, StructType(entries.schema.fields[:]).add("position", "long")
    )
    return unwrap_rows(
        merged, url_key=substring_index("key", " ", 1), position=col("position")
    )


def summarize_capture_history(index: DataFrame) -> DataFrame:
    """Return the first index position, capture count, time range and distinct payload count per ``url_key``."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("n_captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        count_distinct("payload_digest").alias("n_versions"),
    )
