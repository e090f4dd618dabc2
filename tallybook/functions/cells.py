"""Split CSV records (RFC 4180) into cells and parse each cell as its column's data type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tallybook.functions.dates import parse_sheet_timestamp
from tallybook.schemas import TEXT, TIME

# Possessive quantifiers avoid backtracking, so matching takes linear time and constant stack even on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_record(text: Column) -> Column:
    """Split a CSV record into unquoted cells. Return null if its quoting is malformed."""
    raw_cells = regexp_extract_all(concat(lit(","), text), lit(f",({_CELL_PATTERN})"))
    return when(text.rlike(r'\A[^"\r\n]*+\z'), split(text, ",")).when(
        text.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"),
        transform(raw_cells, _unquote),
    )


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``. Return null if it is empty or malformed.

    Text is returned unchanged. Numbers and timestamps may be padded with spaces. Decimals are rounded half away
    from zero and must then fit the column's precision.
    """
    if data_type == TEXT:
        return when(cell != "", cell)
    trimmed = trim(cell)
    if data_type == TIME:
        return parse_sheet_timestamp(trimmed)
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DecimalType) else _INTEGER_PATTERN
    )
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type.simpleString()))


def is_malformed(cell: Column, data_type: DataType) -> Column:
    """Check whether a cell is non-blank and cannot be parsed as ``data_type``."""
    return (trim(cell) != "") & parse_cell(cell, data_type).isNull()
