"""Corpus pipeline: quality-filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except
the last preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tallybook.llm.byte_bpe import ByteBpe
from tallybook.llm.contamination import drop_contaminated
from tallybook.llm.frames import stored, unwrap_rows
from tallybook.llm.jaccard import drop_near_duplicates
from tallybook.llm.line_templates import drop_recurring_lines
from tallybook.llm.quality import train_quality_model
from tallybook.llm.queries import read_table


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the other columns into a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Null text is scored as empty, and duplicate rows get the same prediction. Without labels, all documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unwrap_rows(
        model.score(_pack_passthrough_columns(docs)).filter("predicted = 1"),
        text=col("text"),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them, and update ``n_chars``.

    Documents that become blank are dropped. Documents that were already null or blank are kept unchanged.
    """
    cleaned_df = drop_recurring_lines(_pack_passthrough_columns(docs), keep_first=True)
    is_unchanged = col("n_dropped") == 0
    output_columns = {"text": col("text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        output_columns["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text").cast(dtype)
        )
    return unwrap_rows(
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")), **output_columns
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity of five-word shingles, keeping the smallest id per group.

    Null and blank texts are never grouped and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids``, its token count, and whether the ids decode back to the original text.

    Null text is encoded as an empty string.
    """
    return unwrap_rows(
        ByteBpe().encode(_pack_passthrough_columns(docs), decoded=True),
        text=col("text"),
        ids=col("ids"),
        n_tokens=col("n_tokens"),
        round_trips=col("decoded") == coalesce("text", lit("")).cast("binary"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
