"""Load the input tables and cast them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    lower,
    raise_error,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NullType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tallybook.functions.cells import parse_cell
from tallybook.functions.columns import quote_identifier
from tallybook.functions.dates import stored_time
from tallybook.schemas import SOURCE_SCHEMAS, TEXT, TIME
from tallybook.session import run_concurrently
from tallybook.sources.folders import Folder
from tallybook.sources.tables import COMMITS_DIR, MissingTableError, StoredTable

CATALOG_PREFIX = "catalog:"
PINNED_INPUTS_NAME = "_pinned_inputs"
# Metadata columns that jobs add to the logs they write.
METADATA_COLUMNS = ("action", "folded_moves")

Locations = str | Sequence[str]


class SchemaError(ValueError):
    """An input is missing a required column, or a column cannot be cast to its declared type."""


class ChangedInputError(ValueError):
    """A job cannot resume from stored results because an input they depend on has changed."""


def _resolve_table_location(
    spark: SparkSession, location: str, name: str
) -> str | None:
    """Return the table's path or catalog name in ``location``, or None if it is not found."""
    if location.startswith(CATALOG_PREFIX):
        table_ref = f"{location}.{name}"
        return (
            table_ref
            if spark.catalog.tableExists(table_ref.removeprefix(CATALOG_PREFIX))
            else None
        )
    folder = Folder(spark, location)
    entry = next(filter(folder.has, (name, f"{name}.parquet", f"{name}.csv")), None)
    return entry and f"{folder.path}/{entry}"


def _is_stored_table(spark: SparkSession, path: str) -> bool:
    return not path.endswith(".parquet") and Folder(spark, path).has(COMMITS_DIR)


class _RawInput(NamedTuple):
    """A raw input DataFrame and its source paths. ``paths`` is None for catalog tables."""

    rows: DataFrame
    paths: list[str] | None


def _open(spark: SparkSession, table_ref: str) -> _RawInput:
    if table_ref.startswith(CATALOG_PREFIX):
        return _RawInput(spark.table(table_ref.removeprefix(CATALOG_PREFIX)), None)
    if table_ref.endswith(".csv"):
        return _RawInput(
            spark.read.csv(
                table_ref, header=True, multiLine=True, escape='"', mode="FAILFAST"
            ),
            [table_ref],
        )
    if _is_stored_table(spark, table_ref):
        table = StoredTable(spark, table_ref)
        return _RawInput(table.read(), table.folders())
    return _RawInput(spark.read.parquet(table_ref), [table_ref])


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a column needs no cast. Wider decimals, as in a closed period's log, keep their precision."""
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            source_type.scale == target_type.scale
            and target_type.precision <= source_type.precision <= 18
        )
    return source_type == target_type


def _is_castable(source_type: DataType, target_type: DataType) -> bool:
    if source_type == TEXT or isinstance(source_type, NullType):
        return True
    if target_type == TIME:
        return isinstance(source_type, (DateType, TimestampType))
    return isinstance(source_type, NumericType) or (
        target_type == TEXT and isinstance(source_type, DateType)
    )


def _cast_column(
    table_name: str, source_field: StructField, target_field: StructField
) -> Column:
    target_type = target_field.dataType
    error_prefix = f"{table_name}.{target_field.name} cannot take type {target_type.simpleString()}"
    if not _is_castable(source_field.dataType, target_type):
        raise SchemaError(
            f"{error_prefix}: it is stored as {source_field.dataType.simpleString()}"
        )
    value = col(f"`{source_field.name}`")
    if source_field.dataType == TEXT:
        cast_value = (
            stored_time(trim(value))
            if target_type == TIME
            else parse_cell(value, target_type)
        )
        has_value = trim(value) != ""
    else:
        cast_value = value.try_cast(target_type)
        has_value = value.isNotNull()
    cast_error = raise_error(
        concat(lit(f"{error_prefix}: it holds "), value.cast("string"))
    )
    return when(has_value & cast_value.isNull(), cast_error).otherwise(cast_value)


def _build_cast_expressions(
    table_name: str, raw_schema: StructType, schema: StructType
) -> dict[str, Column]:
    """Build a cast for each declared column with an incompatible type. Name matching is case-insensitive."""
    raw_fields = {field.name.lower(): field for field in raw_schema}
    missing_cols = [name for name in schema.names if name not in raw_fields]
    if missing_cols:
        raise SchemaError(
            "required columns are missing: "
            + ", ".join(f"{table_name}.{name}" for name in missing_cols)
        )
    return {
        field.name: _cast_column(table_name, raw_fields[field.name], field).alias(
            field.name
        )
        for field in schema
        if not _is_compatible_type(raw_fields[field.name].dataType, field.dataType)
    }


def normalize_types(df: DataFrame, name: str, keep_extra: bool = False) -> DataFrame:
    """Cast ``df`` to the declared schema of the input ``name``.

    Strings are parsed as spreadsheet cells, so blanks become null. An unparseable value fails the job with
    an error naming the table and column, because a null would be treated as a zero-quantity movement.
    """
    schema = SOURCE_SCHEMAS[name]
    cast_exprs = _build_cast_expressions(name, df.schema, schema)
    if not cast_exprs and df.columns == schema.names:
        return df
    extra_cols = [
        quote_identifier(column)
        for column in df.columns
        if keep_extra and column.lower() not in schema.names
    ]
    declared_cols = [
        cast_exprs.get(column, col(column).alias(column)) for column in schema.names
    ]
    return df.select(*declared_cols, *extra_cols)


class Sources:
    """Lazily loaded input tables, cast to their declared schemas.

    A location is ``catalog:<database>``, or a directory containing ``<name>/`` (plain Parquet or a stored table),
    ``<name>.parquet`` or ``<name>.csv``. With multiple locations, each table is read from the first that has it.
    """

    def __init__(self, spark: SparkSession, location: Locations):
        self.spark = spark
        self.locations = list(
            map(str, location if isinstance(location, (list, tuple)) else [location])
        )
        self._opened: dict[str, _RawInput] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return normalize_types(self.as_stored(name), name)

    def address(self, name: str) -> str:
        """Resolve an input to its path or catalog name."""
        for location in self.locations:
            if table_ref := _resolve_table_location(self.spark, location, name):
                return table_ref
        raise MissingTableError(
            f"there is no table {name} at {' or '.join(self.locations)}"
        )

    def arrival_path(self, name: str) -> str:
        """The path at which an input's files arrive. Only in plain Parquet does a new file mean new rows."""
        table_ref = self.address(name)
        if (
            table_ref.startswith(CATALOG_PREFIX)
            or table_ref.endswith(".csv")
            or _is_stored_table(self.spark, table_ref)
        ):
            raise MissingTableError(
                f"a stream needs {name} as plain Parquet files, which {table_ref} is not"
            )
        return table_ref

    def as_stored(self, name: str) -> DataFrame:
        """Return the raw input with its original schema."""
        return self._input(name).rows

    def with_site_columns(self, name: str) -> DataFrame:
        """Return an input cast to its declared schema, with any site-specific columns nested in a ``site`` struct."""
        df, declared_cols = (
            normalize_types(self.as_stored(name), name, keep_extra=True),
            SOURCE_SCHEMAS[name].names,
        )
        if len(df.columns) > len(declared_cols) and self._is_stored(name):
            df = df.drop(*METADATA_COLUMNS)
        extra_cols = [
            quote_identifier(column) for column in df.columns[len(declared_cols) :]
        ]
        return (
            df.select(*declared_cols, struct(*extra_cols).alias("site"))
            if extra_cols
            else df
        )

    def _is_stored(self, name: str) -> bool:
        table_ref = self.address(name)
        return not table_ref.startswith(CATALOG_PREFIX) and _is_stored_table(
            self.spark, table_ref
        )

    def _input(self, name: str) -> _RawInput:
        if name not in self._opened:
            self._opened[name] = _open(self.spark, self.address(name))
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load multiple inputs, listing their files and reading their schemas concurrently."""
        return run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in names]
        )

    def check(self, names: Iterable[str]) -> None:
        """Fail fast if an input is missing or cannot be cast. Only columns that need a cast are scanned."""
        run_concurrently(self.spark, [partial(self._check, name) for name in names])

    def _check(self, name: str) -> None:
        raw_df = self.as_stored(name)
        cast_exprs = _build_cast_expressions(name, raw_df.schema, SOURCE_SCHEMAS[name])
        try:
            if cast_exprs:
                raw_df.select(*cast_exprs.values()).write.format("noop").mode(
                    "append"
                ).save()
        except PySparkException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise SchemaError(error.getMessageParameters()["errorMessage"]) from error

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a short hash that changes when any file of the named inputs is added, deleted or rewritten."""
        paths = [
            path
            for df, input_paths in map(self._input, names)
            for path in input_paths or df.inputFiles()
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(lower(F.hex(digest))).first()[0] or "empty"

    def pin(self, names: Sequence[str], location: str) -> None:
        """Record the input fingerprint for the tables at ``location``, or fail if it differs from the recorded one."""
        pin_dir = Folder(self.spark, f"{location}/{PINNED_INPUTS_NAME}")
        fingerprint = self.fingerprint(names)
        if pin_dir.size() == 0:
            pin_dir.mark(fingerprint)
        elif not pin_dir.has(fingerprint):
            raise ChangedInputError(
                f"{' or '.join(names)} changed since {location} was begun; use a new location"
            )


def load_source(
    spark: SparkSession, location: Locations, name: str, keep_extra: bool = False
) -> DataFrame:
    """Load one input and cast it to its declared schema; ``keep_extra`` retains undeclared columns."""
    return normalize_types(Sources(spark, location).as_stored(name), name, keep_extra)
