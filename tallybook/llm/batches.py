"""Process text in size-bounded Arrow batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times as much memory as the slice itself.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def to_valid_utf8(values: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. Non-string arrays are returned unchanged."""
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        return values
    texts = values.fill_null("") if values.null_count else values
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches at row boundaries so that each slice holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(slice_ids)]):
            yield batch.slice(start, end - start)


def with_kernel_columns(
    df: DataFrame, input_col: str, make_kernel: Callable[[], Kernel], output_ddl: str
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed from ``input_col`` by a kernel created once per task."""
    fields = StructType.fromDDL(output_ddl)
    input_df = df.drop(*fields.names)
    (input_col,) = (name for name in input_df.columns if name.lower() == input_col)
    output_names = [*input_df.columns, *fields.names]
    # mapInArrow cannot handle column names containing dots, so use temporary positional aliases.
    aliases = [f"column_{index}" for index in range(len(input_df.columns))]
    input_col = aliases[output_names.index(input_col)]

    def apply_kernel(batches: Batches) -> Batches:
        kernel = None
        for batch in slice_batches(batches, input_col):
            kernel = kernel or make_kernel()
            yield pa.record_batch(
                [*batch.columns, *kernel(to_valid_utf8(batch[input_col]))],
                [*aliases, *fields.names],
            )
            pa.default_memory_pool().release_unused()

    input_df = input_df.toDF(*aliases)
    return input_df.mapInArrow(
        apply_kernel, StructType([*input_df.schema, *fields])
    ).toDF(*output_names)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the word dictionary and each occurrence's dictionary index and row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices[is_word.to_numpy(zero_copy_only=False)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes of each sequence's prefix and suffix into a single hash."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed + suffix_hashes


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
