"""Tables published for downstream consumers as plain files in a fixed directory.

Each new version is written to a staging directory and then renamed into place, so the path never contains partial
output or a mix of versions. This requires atomic directory renames, as provided by HDFS and shared mounts.

The previous version is deleted only if this application wrote it and nothing has been added since. Otherwise it
is archived in the ``_superseded`` directory next to the table, subject to the site's own retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.sources.folders import Folder
from tallybook.sources.tables import (
    DEFAULT_COMMIT_TAG,
    MissingTableError,
    conform_to_schema,
)

# Subdirectory with one marker file named after the run that wrote the table. Readers skip names starting with "_".
WRITER_MARKER = "_written_by"


class PublishedTable:
    """A single-writer table at ``path`` that supports only full overwrites."""

    file_format = "parquet"
    write_options: dict[str, str] = {}
    read_options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema

    def last_tag(self) -> str | None:
        """Return the tag of the current version, if any."""
        return next(
            iter(Folder(self.spark, f"{self.path}/{WRITER_MARKER}").names()), None
        )

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return Folder(self.spark, self.path).has(WRITER_MARKER)

    def read(self) -> DataFrame:
        """Read the current version with the declared schema. The DataFrame is valid until the next overwrite."""
        if not self.exists():
            raise MissingTableError(f"no table has been published at {self.path}")
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **self.read_options
        )

    def replace(self, df: DataFrame, tag: str = DEFAULT_COMMIT_TAG) -> None:
        """Overwrite the table with ``df``, cast to the declared schema."""
        with Folder(self.spark, self.path).replacement() as staging_path:
            conform_to_schema(df, self.schema).write.save(
                staging_path, self.file_format, **self.write_options
            )
            Folder(self.spark, f"{staging_path}/{WRITER_MARKER}").mark(tag)


class CsvTable(PublishedTable):
    """A published table stored as UTF-8 CSV files with headers, which round-trip losslessly.

    Nulls are written as empty fields and empty strings as ``""``. Leading and trailing whitespace, quotes and
    line breaks are preserved.
    """

    file_format = "csv"
    write_options = {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Keep each file within the spreadsheet limit of 1,048,576 rows.
        "maxRecordsPerFile": "1000000",
    }
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    read_options = {**write_options, "nullValue": uuid.uuid4().hex}


def publish_table(
    df: DataFrame, schema: StructType, path: str, tag: str = DEFAULT_COMMIT_TAG
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` cast to ``schema``, and return the published data."""
    table = PublishedTable(df.sparkSession, path, schema)
    table.replace(df, tag)
    return table.read()


def get_published_table(
    spark: SparkSession, location: str, name: str
) -> PublishedTable:
    """Return a handle to a table that the refresh jobs publish at ``location``."""
    return PublishedTable(spark, f"{location}/{name}", PUBLISHED_SCHEMAS[name])
