"""Tests for the built-in reports against their reference SQL, and for the pipeline on synthetic cases."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallybook.llm import queries, queries_sql
from tests.helpers import to_multiset
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

BENCHMARK_ITEM = generate_text("item", 14)
FOOTER_TEMPLATE = "Sent from my own phone at {}:00"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS_SQL),
    ],
    ids=["similar_documents", "benchmark_leaks"],
)
def test_reports_match_reference_sql(spark, sample_inputs, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_inputs}/{name}.parquet'"
        )
    expected = connection.sql(sql)
    result_df = query(spark, sample_inputs)
    assert result_df.columns == list(expected.columns)
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def write_corpus(spark, folder, rows, labels=()):
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "predicted", "n_dropped", "decoded")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: generate_text(n, 80) for n in range(60)}
    # Synthetic, deliberately corrupted texts.
    corrupted = {
        n: "!! ".join(generate_text(n, 50).upper().split()) for n in range(100, 120)
    }
    with_footer = {n: f"{clean[n]}\n{FOOTER_TEMPLATE.format(n)}" for n in range(10, 15)}
    duplicates_and_leaks = {
        200: clean[0],
        201: clean[1] + " more",
        202: f"{generate_text(202, 70)} {BENCHMARK_ITEM}",
        203: clean[2],
        204: clean[2],
    }
    labels = [(n, int(n in clean)) for n in [*clean, *corrupted] if n % 2]
    folder = write_corpus(
        spark,
        tmp_path,
        (clean | corrupted | with_footer | duplicates_and_leaks).items(),
        labels,
    )
    result = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, row.text) for row in result) == sorted(
        (clean | {10: with_footer[10]}).items()
    )
    assert all(
        row.round_trips
        and row.n_tokens == len(row.ids) > 0
        and row.n_chars == len(row.text)
        for row in result
    )


@pytest.mark.parametrize(
    "rows",
    [with_edge_case_rows([generate_text(1, 30), generate_text(2, 30)]), []],
    ids=["odd", "empty"],
)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, rows)
    docs_df = queries.read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        added_columns = (
            ["ids", "n_tokens", "round_trips"]
            if stage is corpus_pipeline.encode
            else []
        )
        duplicate_count = (
            {
                corpus_pipeline.strip_boilerplate: 1,
                corpus_pipeline.keep_one_copy: 2,
            }.get(stage, 0)
            if rows
            else 0
        )
        output_rows = result_df.collect()
        assert (
            result_df.columns == docs_df.columns + added_columns
            and len(output_rows) == len(rows) - duplicate_count
        )
        assert preserves_conflicting_columns(output_rows)
        assert all(
            row.score == row.predicted == row.n_dropped == row.decoded == "mine"
            for row in output_rows
        )
