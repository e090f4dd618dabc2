"""Generate a small labelled dataset of text blocks from synthetic pages in three common markup styles."""

from __future__ import annotations

import random

import numpy as np

from tallybook.llm.html_blocks import text_blocks

# Each synthetic block repeats one of these two words, so its label can be recovered after parsing.
KEPT, DROPPED = "keep", "drop"
STYLES = ("semantic", "named", "bare")
PAGES_PER_STYLE = 120
# Maps each page section to its semantic tag and the CSS class that identifies it on a plain div.
PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "form": ("form", "newsletter"),
    "footer": ("footer", "footer"),
}


def _generate_page(style: str, rng: random.Random) -> str:
    def make_text(word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def make_link(word: str, max_words: int) -> str:
        return f'<a href="/">{make_text(word, 1, max_words)}</a>'

    def make_link_list(max_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f"<li>{make_link(DROPPED, max_words)}</li>"
                for _ in range(rng.randint(2, 5))
            )
            + "</ul>"
        )

    def make_section(name: str, inner_html: str, probability: float = 1.0) -> str:
        tag, css_class = PAGE_SECTIONS[name]
        tag = tag if style == "semantic" else "div"
        attributes = "" if style == "bare" else f' class="{css_class}"'
        return (
            f"<{tag}{attributes}>{inner_html}</{tag}>"
            if rng.random() < probability
            else ""
        )

    def make_boilerplate() -> str:
        """Generate boilerplate, kept short on bare pages because only markup distinguishes long boilerplate from articles."""
        words = make_text(DROPPED, 1, 16 if style == "bare" else rng.choice([16, 150]))
        tag = rng.choice(["div"] if style == "bare" else ["div", "div", "p", "p", "h3"])
        return f"<{tag}>{words} {make_link(DROPPED, 3) * rng.randint(0, 1)}</{tag}>"

    def make_passage() -> str:
        fragment_weights = {
            f"<p>{make_text(KEPT, 15, 150)}</p>": 8,
            f"<p>{make_text(KEPT, 1, 14)}</p>": 3,
            f"<div>{make_text(KEPT, 20, 150)}</div>": 2,
            f"<p>{make_text(KEPT, 2, 50)} {make_link(KEPT, 6)}</p>": 3,
            f"<h2>{make_text(KEPT, 1, 8)}</h2><div>{make_text(KEPT, 25, 90)}</div>": 1,
            f"<ul><li>{make_text(KEPT, 1, 12)}</li><li>{make_text(KEPT, 2, 12)} {make_link(KEPT, 2)}</li></ul>": 1,
        }
        if style != "bare":
            fragment_weights[make_section("advert", make_boilerplate())] = 1
            fragment_weights[f"<p>{make_link(KEPT, 10)}</p>"] = 0.5
            fragment_weights[make_link_list(3)] = 0.5
        return rng.choices(list(fragment_weights), fragment_weights.values())[0]

    headline = f"<h1>{make_text(KEPT, 1, 12)}</h1>"
    body = "".join(make_passage() for _ in range(rng.randint(1, 9)))
    headline *= rng.random() < 0.7
    has_wrapper = rng.random() < 0.6
    wrapped_article = rng.choice(
        [
            make_section("article", headline + body),
            headline + make_section("article", body),
        ]
    )
    article = wrapped_article if has_wrapper else headline + body
    comments = "".join(
        f"<div>{make_link(DROPPED, 2)}</div>{make_boilerplate()}"
        for _ in range(rng.randint(1, 3))
    )
    before = [
        make_section(name, make_boilerplate(), 0.5)
        for name in ("notice", "header", "advert")
    ] + [make_section("menu", make_link_list(2))]
    after = [
        make_section(name, make_boilerplate(), 0.5) for name in ("form", "footer")
    ] + [make_section("comments", comments, 0.4)]
    after.append(
        make_section(
            "sidebar", f"<h3>{make_text(DROPPED, 1, 3)}</h3>{make_link_list(8)}", 0.6
        )
    )
    for sections in (before, after):
        sections.append(
            f"<div>{make_boilerplate()}</div>".replace("h3>", "p>")
            * rng.randint(0, has_wrapper)
        )
        rng.shuffle(sections)
        if rng.random() < 0.15:
            sections.clear()
    return "".join([*before, article, *after])


def generate_labelled_blocks(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for about 6,000 synthetic blocks. The label is true for article content."""
    rng = random.Random(seed)
    pages = [
        text_blocks(_generate_page(style, rng))
        for style in STYLES
        for _ in range(PAGES_PER_STYLE)
    ]
    labels = [text.startswith(KEPT) for texts, _ in pages for text in texts]
    return np.vstack([features for _, features in pages]), np.array(labels)
