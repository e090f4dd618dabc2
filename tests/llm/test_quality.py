"""Tests for the quality classifier, evaluated by held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallybook.llm import queries
from tallybook.llm.quality import Ftrl, train_quality_model
from tests.llm.corpora import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 60).split()
    return random.Random(seed).choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_learns_from_few_labels_and_scores_edge_case_rows(spark):
    rows = with_edge_case_rows(
        generate_text(n, 60) if n % 4 else make_corrupted_text(n) for n in range(300)
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, int(n % 4 > 0)) for n in range(150)),
            (None, 0),
            (2, None),
            (3, 1),
            (9999, 0),
        ],
    )
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("replaced")
    )
    result = train_quality_model(docs_df, labels_df).score(docs_df).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in result
        if row.doc_id in range(150, 300)
    )
    assert len({(row.text or "", row.score) for row in result}) == len(
        {row.text or "" for row in result}
    )


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, sample_inputs, tmp_path
):
    labels_df = queries.read_table(spark, sample_inputs, "labels")
    scores_df = queries.quality_scores(spark, sample_inputs)
    held_out_by_label = (
        scores_df.filter("held_out").join(labels_df, "doc_id").groupBy("quality")
    )
    assert all(
        accuracy >= 0.9
        for _, accuracy in held_out_by_label.agg(
            expr("avg(int(predicted = quality))")
        ).collect()
    )

    flipped_labels_df = labels_df.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_inputs, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_single_ftrl_update_matches_manual_calculation():
    example = (np.array([0, 1]), np.array([2.0, 0.1]), 1.0)
    weights = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=1, epochs=1).fit([example], 3)
    assert weights == pytest.approx([(1 - 0.2) / ((1 + 1) / 0.5 + 1), 0, 0])


def test_handles_empty_inputs(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "a")])).collect() == [(1, "a", 0.5, 1)]
