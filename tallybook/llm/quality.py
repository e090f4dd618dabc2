"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features come from both the raw words and their word shapes, such as ``Aa,`` for ``Hello,``. Shape features let a
model trained on a few hundred labels generalise to unseen words and other languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallybook.llm.batches import (
    Batches,
    combine_hashes,
    hash_strings,
    split_words,
    value_counts,
    with_kernel_columns,
)
from tallybook.llm.frames import stored

# Regex replacements that build a word shape by collapsing runs of uppercase letters, other letters and digits.
WORD_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))
# Fixed feature indices: the intercept, and the fraction of the longest word n-grams that are duplicates.
INTERCEPT, REPETITION = 0, 1


@dataclass(frozen=True)
class HashedFeatures:
    """Word and word-shape n-grams of up to ``longest`` tokens, hashed into 2 ** ``bits`` features."""

    longest: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in COO format (row, index, value); duplicate entries are to be summed.

        Each value is the square root of the n-gram's relative frequency within its feature group, so the vector
        norm does not depend on text length.
        """
        vocabulary, codes, row_ids = split_words(texts)
        shapes = vocabulary
        for pattern, replacement in WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        all_rows = np.arange(len(texts))

        def count_ngrams(tokens: np.ndarray):
            hashes = tokens
            for n in range(1, self.longest + 1):
                in_same_text = row_ids[: len(hashes)] == row_ids[n - 1 :]
                indices = (hashes[in_same_text] >> np.uint64(64 - self.bits)).astype(
                    np.int64
                )
                keys, counts = value_counts(
                    row_ids[n - 1 :][in_same_text] << self.bits | indices
                )
                rows, indices = divmod(keys, 1 << self.bits)
                yield rows, indices, counts, np.bincount(rows, counts, len(texts))
                hashes = combine_hashes(hashes[:-1], tokens[n:])

        word_ngrams = list(count_ngrams(hash_strings(vocabulary)[codes]))
        groups = [
            *word_ngrams,
            *count_ngrams(
                ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][codes]
            ),
        ]
        rows, _, counts, totals = word_ngrams[-1]
        repetition_ratio = np.bincount(rows, counts - 1, len(texts)) / np.maximum(
            totals, 1
        )
        entries = [
            (rows, indices, np.sqrt(counts / totals[rows]))
            for rows, indices, counts, totals in groups
        ]
        entries.append((all_rows, np.full(len(texts), INTERCEPT), np.ones(len(texts))))
        entries.append((all_rows, np.full(len(texts), REPETITION), repetition_ratio))
        return tuple(map(np.concatenate, zip(*entries)))

    def vectors(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's sparse feature vector as a list of distinct indices and a list of values."""
        rows, indices, values = self.of(texts)
        keys, inverse = np.unique(rows << self.bits | indices, return_inverse=True)
        rows, indices = divmod(keys, 1 << self.bits)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        columns = indices.astype(np.int32), np.bincount(inverse, values).astype(
            np.float32
        )
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader, with a learning rate of ``alpha`` / (``beta`` + gradient norm) per weight."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 5

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; zero where ``abs(z)`` is below ``l1``."""
        denominator = (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], n_features: int
    ) -> np.ndarray:
        """Train on (indices, values, label) examples, shuffled with a fixed seed, and return the weights."""
        z = np.zeros(n_features)
        grad_sq_sum = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, values, label = examples[i]
                old_sq_sum = grad_sq_sum[indices]
                weights = self.weights(z[indices], old_sq_sum)
                gradient = (
                    0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label
                ) * values
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self.weights(z, grad_sq_sum)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained logistic regression model with one weight per hashed feature."""

    features: HashedFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted`` (1 if score >= 0.5).

        The score depends only on the text, so duplicate rows get the same score. A null or empty text has only the
        intercept feature. The weights are broadcast; their size is fixed by the number of features.
        """
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> list[pa.Array]:
            rows, indices, values = features.of(texts)
            margins = np.bincount(rows, weights.value[indices] * values, len(texts))
            return [pa.array(0.5 + 0.5 * np.tanh(margins / 2))]

        scored = with_kernel_columns(
            docs, "text", lambda: predict_proba, "score double"
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit(batches: Batches, features: HashedFeatures, optimizer: Ftrl) -> Batches:
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for batch in batches
        for indices, values, label in zip(
            batch["places"], batch["values"], batch["label"]
        )
    ]
    weights = optimizer.fit(examples, 1 << features.bits).astype("<f4")
    yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    features: HashedFeatures = HashedFeatures(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The updates are sequential, so training runs in a single task on at most ``max_examples`` documents, sampled
    by id hash. Null ids and other label values are ignored. Multiple labels for an id are averaged, and an id with
    multiple texts uses the first in sort order. With no training examples, every score is 0.5.
    """
    sample = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    vector_schema = "places array<int>, values array<float>"
    vectors = with_kernel_columns(
        examples, "text", lambda: features.vectors, vector_schema
    )
    train_df = stored(vectors.drop("text")).coalesce(1).sortWithinPartitions("doc_id")
    fitted = train_df.mapInArrow(
        partial(_fit, features=features, optimizer=optimizer), "weights binary"
    ).collect()
    weights = (
        np.frombuffer(fitted[0].weights, "<f4")
        if fitted
        else np.zeros(1 << features.bits, np.float32)
    )
    return QualityModel(features, weights)
