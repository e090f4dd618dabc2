"""Extract the main text of web pages, using a decision tree to classify text blocks as article or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, posexplode, xxhash64

from tallybook.llm.batches import with_kernel_columns
from tallybook.llm.html_blocks import FEATURES, text_blocks
from tallybook.llm.html_examples import generate_labelled_blocks


@dataclass(frozen=True)
class Split:
    """A decision tree node that tests whether ``feature`` is at most ``limit``. Each child is a subtree or a label."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def predict_is_article(tree: Split | bool, features: list[float]) -> bool:
    """Predict whether a block is part of the article."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree


def _grow_subtree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Split | bool:
    n_samples, n_positive = len(labels), labels.sum()
    majority_label = bool(2 * n_positive >= n_samples)
    if max_depth == 0 or n_positive in (0, n_samples):
        return majority_label
    order = np.argsort(features.T, axis=1)
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, n_samples)
    n_positive_low = np.cumsum(labels[order], axis=1)[:, :-1]
    purity = n_positive_low**2 / n_low + (n_positive - n_positive_low) ** 2 / (
        n_samples - n_low
    )
    is_valid_split = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(n_low, n_samples - n_low) >= min_samples_leaf
    )
    if not is_valid_split.any():
        return majority_label
    feature, split_index = np.unravel_index(
        np.argmax(np.where(is_valid_split, purity, -1)), purity.shape
    )
    threshold = float(values[feature, split_index : split_index + 2].mean())
    is_low = features[:, feature] <= threshold
    low, high = (
        _grow_subtree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(int(feature), threshold, low, high)


def fit_decision_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 6,
    min_samples_leaf: int = 8,
) -> Split | bool:
    """Fit a decision tree using Gini impurity. Ties go to the earlier feature, and tied or empty leaves predict True.

    Pages with and without article markup follow different rules, so the root splits on ``page_marks_article``
    whenever the training data contains both.
    """
    root_feature = FEATURES.index("page_marks_article")
    is_marked = features[:, root_feature] > 0.5
    if is_marked.all() or not is_marked.any():
        return _grow_subtree(features, labels, max_depth, min_samples_leaf)
    unmarked, marked = (
        _grow_subtree(features[mask], labels[mask], max_depth, min_samples_leaf)
        for mask in (~is_marked, is_marked)
    )
    return Split(root_feature, 0.5, unmarked, marked)


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``block_no``, ``text`` and features for each text block, to label for ``train_tree``."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
    )

    def parse_batch(html_batch: pa.Array) -> list[pa.Array]:
        parsed = map(text_blocks, html_batch.to_pylist())
        rows = [
            [(text, *row) for text, row in zip(texts, features.tolist())]
            for texts, features in parsed
        ]
        return [pa.array(rows, pa.list_(block_type))]

    schema = f"blocks array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
    parsed_pages = with_kernel_columns(
        pages.select("page_id", "html"), "html", lambda: parse_batch, schema
    )
    blocks = parsed_pages.select(
        "page_id", posexplode("blocks").alias("block_no", "block")
    )
    return blocks.select("page_id", "block_no", "block.*")


def train_tree(labelled_blocks: DataFrame, max_examples: int = 100_000) -> Split | bool:
    """Train a decision tree on ``extract_page_blocks`` rows labelled with a boolean ``keep`` column.

    At most ``max_examples`` rows are sampled by hash. Rows with a null feature or label are ignored.
    """
    columns = [*FEATURES, "keep"]
    examples = labelled_blocks.dropna(subset=columns).select(
        *columns, xxhash64("*").alias("draw")
    )
    sample = examples.orderBy("draw").limit(max_examples).drop("draw")
    training_data = np.array(sample.collect(), float).reshape(-1, len(columns))
    return fit_decision_tree(training_data[:, :-1], training_data[:, -1] > 0)


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add the article from ``html`` as ``text``, one line per block, and its length in code points as ``n_chars``.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space. If
    ``tree`` is omitted, one is fitted to the built-in labelled blocks. Null, empty and boilerplate-only pages yield
    empty text. Malformed HTML is parsed on a best-effort basis. Pages are processed independently, so there is no
    shuffle and duplicate rows get the same text.
    """
    tree = fit_decision_tree(*generate_labelled_blocks()) if tree is None else tree

    def extract_article(html: str) -> str:
        texts, features = text_blocks(html)
        return "\n".join(
            text
            for text, row in zip(texts, features.tolist())
            if predict_is_article(tree, row)
        )

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(extract_article, html_batch.to_pylist()), pa.string())]

    extracted = with_kernel_columns(pages, "html", lambda: extract_batch, "text string")
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
