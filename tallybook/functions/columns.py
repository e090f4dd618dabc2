"""General helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream filters. The value is unchanged.

    Spark pushes a predicate below a projection by inlining the projected expressions. For a large expression,
    this duplicates work and makes the generated code too large for the JVM to compile. The explode acts as a
    barrier to predicate pushdown.
    """
    return explode(array(value))
