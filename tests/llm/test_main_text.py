"""Tests for main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re

from pyspark.sql.functions import col, lit

from tallybook.llm import queries
from tallybook.llm.html_examples import generate_labelled_blocks
from tallybook.llm.main_text import (
    predict_is_article,
    extract_main_text,
    fit_decision_tree,
    extract_page_blocks,
    train_tree,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

ONE = generate_text(1, 70)
TWO = generate_text(2, 45)
NOISE = generate_text(3, 50)
NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'
PAGES = {
    f"""<html><head><title>T</title><style>p{{}}</style><script>let a = "</p>";</script></head><body>
    <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div id=cookieBanner><p>{NOISE}</div>
    <main><article><header><h1>A &amp; B</h1></header><p>{ONE}<div class="ad slot">{NOISE}</div>
    <p>Short\n\t one<br>more <b>bo</b>ld &#233;&#x1F600;<p hidden>{NOISE}<p>{TWO} <a href=x>here</a></article>
    <section id="comments"><article><p>{NOISE}</p></article></section></main><aside><p>{NOISE}</p></aside>
    <form><p>{NOISE}<input></form><!-- {NOISE} --><footer>{NOISE}</footer>""": (
        f"A & B\n{ONE}\nShort one more bold é😀\n{TWO} here"
    ),
    f"""<body class="sidebar"><div class="wrap has-sidebar"><div class=menu>{NAV_LINKS_HTML}</div><div class="entry-content">
    <h2>Title</h2><p>{ONE}</p><ul><li>first<li>second</ul></div><div class="comment">{NOISE}</div></div>""": (
        f"Title\n{ONE}\nfirst\nsecond"
    ),
    f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><p>{ONE}</p><p>Yes.</p></div><div><p>{NOISE}</p></div>": (
        f"Title\n{ONE}\nYes."
    ),
    f"{NAV_LINKS_HTML}<p>{ONE}</p><p>In between.</p><p>{TWO}</p>{NAV_LINKS_HTML}<div>All of it ours</div>": f"{ONE}\nIn between.\n{TWO}",
    f"<main><article><h1>Title</h1><p>Yes.</article><div><p>{NOISE}</div></main>": "Title\nYes.",
    f"{NAV_LINKS_HTML}<h1>Title</h1><div><p>Yes.<p>{ONE}<p>No.</div><div>{generate_text(4, 18)}</div>": f"Title\nYes.\n{ONE}\nNo.",
    f"<aside><p>{NOISE}</aside><p>{ONE}<p>{TWO}<div id=comments><h3>Hi</h3><p>{NOISE}</div>": f"{ONE}\n{TWO}",
    f"<form><nav>{NAV_LINKS_HTML}</nav><article><h1>Wrapped</h1><p>{ONE}</p></article></form>": f"Wrapped\n{ONE}",
    f"</div></html><![odd]><article><p>{ONE}</span> &#{'9' * 5000};": f"{ONE} \ufffd",
    "<article>" + "<div>" * 20_000 + f"<p>{ONE}</p>" * 3_000: "\n".join([ONE] * 3_000),
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    ONE: ONE,
    "": "",
    None: "",
}


def make_pages_df(spark, html_pages):
    rows = [(n or None, None, page) for n, page in enumerate(html_pages)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_extracts_main_text_from_handwritten_pages(spark):
    result = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, [*PAGES, *PAGES]))
    ).collect()
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in PAGES.values()
    ] * 2
    assert preserves_conflicting_columns(result)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_inputs):
    pages = queries.read_table(spark, sample_inputs, "pages")
    for row in (
        queries.page_texts(spark, sample_inputs).join(pages, "page_id").collect()
    ):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, texts))


def test_held_out_accuracy():
    tree = fit_decision_tree(*generate_labelled_blocks())
    features, labels = generate_labelled_blocks(seed=1)
    assert (labels == [predict_is_article(tree, row) for row in features]).mean() > 0.97


def test_trains_tree_from_labelled_dataframe(spark):
    pages = make_pages_df(
        spark, [f"<h2>Title {n}</h2><p>{generate_text(n, n)}</p>" for n in range(1, 9)]
    )
    tree = train_tree(
        extract_page_blocks(pages).withColumn("keep", col("text").startswith("Title"))
    )
    assert [row.text for row in extract_main_text(pages, tree).collect()] == [
        f"Title {n}" for n in range(1, 9)
    ]


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
    assert (
        train_tree(
            extract_page_blocks(make_pages_df(spark, [])).withColumn("keep", lit(False))
        )
        is True
    )
