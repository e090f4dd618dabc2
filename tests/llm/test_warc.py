"""Tests for WARC archive round trips, and for the capture index against an in-memory sort."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tallybook.llm.capture_index import (
    summarize_capture_history,
    build_capture_index,
    merge_runs,
    url_key,
)
from tallybook.llm.warc import list_archives, read_archives, write_archives
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LARGE, SMALL = "é" * 500, "e" * 999


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_pages_round_trip_with_deduplicated_payloads(session, tmp_path):
    htmls = [LARGE] * 9 + [
        SMALL,
        SMALL,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        generate_text(1, 90_000),
    ]
    rows = [(n, f"http://h.test/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[8],
        rows[0],
        (None, None, LARGE),
        (20, "http://h.test/a b\r\nWARC-Type: é", "x"),
    ]
    pages_df = with_conflicting_columns(make_pages_df(session, rows))
    archives_df = write_archives(
        pages_df, str(tmp_path / "a b"), timestamp_seconds("page_id"), archive_bytes=600
    )
    records = (
        read_archives(archives_df)
        .withColumn("second", unix_seconds("captured_at"))
        .collect()
    )

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 8
        stored_fields = (
            ("revisit", 8, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            page_id or 0,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *stored_fields,
        )

    assert Counter(
        (
            r.page_id,
            r.second,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ) == Counter(build_expected_record(page_id, html) for page_id, _, html in rows)
    assert {"about:blank", "http://h.test/a%20b%0D%0AWARC-Type:%20%C3%A9"} < {
        record.url for record in records
    }
    for record in records:
        gzip_member = Path(record.archive.removeprefix("file:")).read_bytes()[
            record.offset :
        ][: record.length]
        assert gzip.decompress(gzip_member).startswith(
            b"WARC/1.1\r\nWARC-Type: " + record.record_type.encode()
        )


def test_ignores_orphaned_files_and_raises_on_truncated_archive(spark, tmp_path):
    (archive_row,) = write_archives(
        make_pages_df(spark, [(1, "u", LARGE)]), str(tmp_path)
    ).collect()
    # Simulate a truncated file left behind by a lost executor.
    orphan_path = tmp_path / "stray.warc.gz"
    orphan_path.write_bytes(
        Path(archive_row.archive.removeprefix("file:")).read_bytes()[:-9]
    )
    assert read_archives(list_archives(spark, str(tmp_path))).count() == 1
    with pytest.raises(PythonException, match="breaks off"):
        read_archives(
            spark.createDataFrame([(str(orphan_path),)], "archive string")
        ).collect()


def test_index_is_globally_sorted_with_skewed_urls(session):
    rng = random.Random(6)
    urls = [
        None,
        "no url",
        *["https://www.hot.test/"] * 20,
        *(f"http://s{n % 7}.test/{n}" for n in range(40)),
    ]
    rows = [
        (rng.choice(urls), rng.choice([None, *range(50)]), "a", n % 1900, "d")
        for n in range(2000)
    ]
    schema = "url string, second int, archive string, offset int, payload_digest string"
    records_df = session.createDataFrame(rows + rows[:5], schema).withColumn(
        "captured_at", timestamp_seconds("second")
    )
    index_df = build_capture_index(with_conflicting_columns(records_df), shard_rows=40)
    result = index_df.orderBy("position").collect()
    sort_keys = [
        (row.url_key, -1 if row.second is None else row.second, row.offset)
        for row in result
    ]
    assert sort_keys == sorted(sort_keys) and [row.position for row in result] == list(
        range(2005)
    )
    assert preserves_conflicting_columns(result)
    for history in summarize_capture_history(index_df).collect():
        positions = [row.position for row in result if row.url_key == history.url_key]
        assert positions == list(
            range(history.first_position, history.first_position + history.n_captures)
        )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "about:blank": "about:blank",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randint(0, 9))) for _ in range(count)]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_handles_empty_input(spark, tmp_path):
    assert (
        build_capture_index(
            read_archives(write_archives(make_pages_df(spark, []), str(tmp_path)))
        ).collect()
        == []
    )
