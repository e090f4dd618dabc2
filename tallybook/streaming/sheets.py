"""Exactly-once streaming ingestion of spreadsheet records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.plans.ingest import ingest_records
from tallybook.streaming.runner import start


def stream_sheet_ingest(
    records: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Load incoming records into the ``plans.ingest`` tables.

    Records are deduplicated against those tables, so duplicates are detected however late they arrive,
    without any streaming state.
    """
    return start(
        records,
        lambda batch_df, _tag: ingest_records(batch_df, location),
        location,
        every,
    )
