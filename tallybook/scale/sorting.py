"""Global sorting for tables with many duplicate sort keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id


def sort_evenly(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by ``order``, breaking ties by input partition ID so that tied rows can be spread across tasks."""
    return df.orderBy(*order, spark_partition_id())
