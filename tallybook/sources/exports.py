"""Read a directory of spreadsheet exports as numbered CSV records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    try_url_decode,
)

from tallybook.functions.quantities import null_to_zero
from tallybook.scale.running import RunningLast, HotKeyPartitioner, RunningSum
from tallybook.session import materialize

# A field that starts with a quote extends to its closing quote, or to the end of a truncated file. Any other
# quote is treated as a literal, so a stray quote corrupts only one record rather than the rest of the file.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
# Spark's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _extract_partition_value(name: str) -> Column:
    return regexp_extract("file", f".*/{name}=([^/]*)/", 1)


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` with its ``file``, position (``place``) and preceding record count (``records_before``).

    Whether a line starts inside a quoted field depends on all preceding lines. Some lines reset the quote state:
    they end in the same state regardless of how they start. Every other line either toggles or preserves it.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line_no")
    )
    lines_df = materialize(
        spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            position.alias("place"),
            col("value").alias("line"),
            col("value")
            .rlike(_UNCLOSED_QUOTE_PATTERN)
            .cast("int")
            .alias("from_outside"),
            concat(lit('"'), "value")
            .rlike(_UNCLOSED_QUOTE_PATTERN)
            .cast("int")
            .alias("from_inside"),
        )
    )
    partitioner = HotKeyPartitioner("file", ["place"], lines_df)
    lines_df = partitioner.scan(
        lines_df, {"flips": RunningSum(expr("int(from_outside > from_inside)"))}
    )
    quote_state_offset = expr(
        "if(from_outside = from_inside, from_inside + flips, NULL)"
    )
    lines_df = partitioner.scan(lines_df, {"settled": RunningLast(quote_state_offset)})
    ends_record = 1 - (null_to_zero("settled") + col("flips")) % 2
    return partitioner.scan(
        lines_df, {"records_before": RunningSum(ends_record)}, exclusive=True
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports in ``folder`` as records with ``export_id``, ``row_no``, ``sheet`` and ``csv_text``.

    An export is one CSV file in ``sheet=<table>/export_id=<number>/``; later exports have higher IDs. Files of
    any size are read line by line, and large ones are split across tasks. An export may also have multiple parts,
    each in a subdirectory ``first_row=<number of its first record>``. If a ``last_row=<number>`` subdirectory
    follows, any extra lines are merged into that record so row numbers cannot overlap with the next part.

    Spark's CSV reader is not used because it neither numbers records nor reports malformed quoting.
    """
    first_row, last_row = (
        _extract_partition_value(name).try_cast("bigint")
        for name in ("first_row", "last_row")
    )
    row_no = least(
        coalesce(first_row, lit(1)) + null_to_zero("records_before"), last_row
    )
    # Decode twice: the partition value is escaped in the directory name, and again in the file URI.
    sheet = replace(_extract_partition_value("sheet"), lit(_HIVE_DEFAULT_PARTITION))
    for _ in range(2):
        sheet = coalesce(try_url_decode(replace(sheet, lit("+"), lit("%2B"))), sheet)
    missing_id_error = raise_error(concat(lit("no export_id=<number> in "), "file"))
    return (
        _read_numbered_lines(spark, folder)
        .groupBy("file", row_no.alias("row_no"))
        .agg(sort_array(collect_list(struct("place", "line"))).alias("lines"))
        .select(
            coalesce(
                _extract_partition_value("export_id").try_cast("bigint"),
                missing_id_error,
            ).alias("export_id"),
            "row_no",
            sheet.alias("sheet"),
            regexp_replace(array_join("lines.line", "\n"), r"\r\z", "").alias(
                "csv_text"
            ),
        )
    )
