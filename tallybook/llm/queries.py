"""Predefined corpus reports. Each takes a SparkSession and the input directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallybook.llm.byte_bpe import ByteBpe
from tallybook.llm.capture_index import build_capture_index
from tallybook.llm.contamination import find_contamination
from tallybook.llm.jaccard import find_near_duplicate_groups
from tallybook.llm.licenses import scan_licenses
from tallybook.llm.line_templates import drop_recurring_lines
from tallybook.llm.main_text import extract_main_text
from tallybook.llm.personal_data import ENTITY_TYPES, sanitize
from tallybook.llm.quality import train_quality_model
from tallybook.llm.warc import read_archives, write_archives
from tallybook.session import create_scratch_dir


def read_table(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the input directory."""
    return spark.read.parquet(f"{inputs}/{name}.parquet")


def _read_documents(spark: SparkSession, inputs: str) -> DataFrame:
    return read_table(spark, inputs, "documents").select("doc_id", "text")


def boilerplate_free_texts(spark: SparkSession, inputs: str) -> DataFrame:
    """Remove boilerplate lines, whose template recurs across documents, from each document's text."""
    return drop_recurring_lines(_read_documents(spark, inputs))


def personal_data(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's PII counts by entity type, spans of PII and terms that reveal it, and sanitized text."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    type_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return sanitize(_read_documents(spark, inputs)).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in type_names
        ],
        sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitized",
    )


def document_licenses(spark: SparkSession, inputs: str) -> DataFrame:
    """Return the common licenses each document names or quotes, the matched spans, and the best containment score."""
    spans = transform(
        "matches",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(_read_documents(spark, inputs)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        array_join(spans, ",").alias("spans"),
        array_max("matches.containment").alias("containment"),
    )


def similar_documents(spark: SparkSession, inputs: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, inputs), n_words=4, threshold=0.85
    ).drop("text")


def quality_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the ids for evaluation."""
    docs = _read_documents(spark, inputs)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = train_quality_model(
        docs, read_table(spark, inputs, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return (
        ByteBpe()
        .encode(_read_documents(spark, inputs), packed=True, decoded=True)
        .select(
            "doc_id",
            "n_tokens",
            sha2("ids", 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_leaks(spark: SparkSession, inputs: str) -> DataFrame:
    """Report benchmark contamination per document: how many words overlap, and with which benchmark items."""
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _read_documents(spark, inputs), read_table(spark, inputs, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, inputs: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, inputs, "pages").select("page_id", "url", "html")
    ).drop("html")


def archived_pages(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``output`` (default: a scratch directory) and return the capture index."""
    archives = write_archives(
        read_table(spark, inputs, "pages"), output or create_scratch_dir(spark)
    )
    return build_capture_index(read_archives(archives, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )
