"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.folders import Folder

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    # Numeric overflow must fail the job rather than produce a null that is treated as zero.
    "spark.sql.ansi.enabled": "true",
    # Most joins rely on adaptive query execution (AQE) to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hot key's rows compress well, so its partition becomes expensive well below the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions Spark otherwise records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when every partition of the smaller side is under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single refresh or micro-batch generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description at every AQE step, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``; entries in ``conf`` take precedence."""
    builder = SparkSession.builder.appName("tallybook").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local mode, where executors are threads in one process, can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory, to be deleted when the application exits."""
    return Folder(spark, get_shared_dir(spark)).subfolder_until_exit()


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so long-running streams do not leak storage."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_dir(spark)).temporary_subfolder() as temp_dir:
        yield _materialize_to_parquet(rows, temp_dir)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use the capacity that large ones leave idle.

    If an action fails, the others still run to completion before the exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
