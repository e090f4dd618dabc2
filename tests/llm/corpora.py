"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ñé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é İ ΟΔΟΣ",
    "😀 漢字\u00a0\u2003a\x00b\x1c\x85c",
    "a" * 70_000,
    "ab " * 30_000,
]
# Names of the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row doc_key digest source size leaf dropped revealing leader found key _salt _table_doc_key a.b".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids from 0 and append edge-case texts, a duplicate row, a duplicate id and rows with null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 30)),
        (None, rows[0][1]),
        (None, generate_text("no id", 30)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
