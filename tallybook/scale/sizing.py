"""Task sizing settings and skew thresholds."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark config key: the target number of rows per task.
TASK_ROWS_SETTING = "spark.tallybook.taskRows"
DEFAULT_TASK_ROWS = 500_000

# A key is hot if it accounts for this fraction of a task's target row count.
HOT_KEY_FRACTION = 1 / 8
# Hot key slices are hash-partitioned across tasks, and many small slices balance better than a few large ones.
SLICES_PER_TASK = 32


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
