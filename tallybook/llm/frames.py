"""DataFrame helpers shared by the operators: document keys, materialization and scalable joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tallybook.scale.joins import HotKeys, lookup
from tallybook.session import materialize

# Session config: the maximum estimated table size, in bytes, that ``broadcast_join_if_small`` will broadcast.
BROADCAST_THRESHOLD_KEY = "spark.tallybook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _doc_key() -> Column:
    """Build a document key that handles null or duplicate ids. Rows share a key only if both id and text match."""
    return concat_ws(":", "doc_id", xxhash64(coalesce("text", lit("")))).alias(
        "doc_key"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(_doc_key(), "doc_id", coalesce("text", lit("")).alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(_doc_key(), struct("*").alias("row"))


def wrapped_text() -> Column:
    """Return the text of a row nested by ``wrap_rows``, or an empty string if it is null."""
    return coalesce("row.text", lit(""))


def unwrap_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any with the same name."""
    with_results = rows.select(
        "row", *[result.alias(f"result_{name}") for name, result in results.items()]
    )
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns.update({name: col(f"result_{name}").alias(name) for name in results})
    return with_results.select(*columns.values())


def doc_sort_key(tie_breaker: str) -> Column:
    """Build a sort key that orders documents by ``doc_id`` (nulls last), then by ``tie_breaker``."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", tie_breaker)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up the upstream shuffle files.

    A multi-step operator then needs only enough disk for its largest step. Queries started by other threads in the
    meantime also have their shuffle files cleaned up on completion, which does not affect their results.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def join_on_doc_key(
    rows: DataFrame, doc_results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a table with at most one small row per ``doc_key``.

    That table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return lookup(rows, stored(doc_results).hint("shuffle_hash"), "doc_key", how=how)


def skew_join_by_counts(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup_table`` whose ``n_rows`` counts them per key, salting hot keys.

    ``by_hash`` uses a shuffle hash join, which suits wide rows and a narrow lookup table, as in ``join_on_doc_key``.
    """
    right = lookup_table.drop("n_rows")
    hot_keys = HotKeys(lookup_table, join_key, spread_by, counted_in="n_rows")
    return hot_keys.lookup(rows, right.hint("shuffle_hash") if by_hash else right, how)


def broadcast_join_if_small(
    rows: DataFrame, lookup_table: DataFrame, join_key: str
) -> DataFrame:
    """Inner join to a materialized ``lookup_table``, broadcasting it if its estimated size is within the threshold.

    Otherwise, fall back to a shuffle join whose skewed partitions Spark can split.
    """
    threshold_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    (estimated_bytes,) = lookup_table.agg(
        F.sum(octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES)
    ).first()
    if (estimated_bytes or 0) <= threshold_bytes:
        return rows.join(broadcast(lookup_table), join_key)
    return lookup(rows, lookup_table, join_key, how="inner")
