"""Helpers for reading file streams and processing each micro-batch exactly once.

No job uses a watermark: staff enter movements days or weeks late, and late data must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.schemas import SOURCE_SCHEMAS
from tallybook.sources.inputs import Locations, Sources

# Limits the micro-batch size when processing a backlog.
MAX_FILES_PER_BATCH = 10_000


def read_input_stream(
    spark: SparkSession,
    location: Locations,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the input ``name`` at ``location`` as a Parquet file stream, using its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, basename = (
        Sources(spark, location).arrival_path(name).rpartition("/")
    )
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def create_streaming_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Create a session with the config of ``spark``, overriding shuffle partitions to set the state store count."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("spark.tallybook."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    location: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its tag to ``apply_batch``, checkpointing under ``location``.

    On restart, Spark replays an interrupted batch with the same tag, so jobs that tag their writes can skip
    those already committed. ``every`` is the trigger interval, such as ``"1 minute"``; if it is not set,
    the query processes all available data and stops.
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/_stream")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(batch_df, f"batch-{batch_id}")
        )
        .start()
    )
