"""Build per-text shingle sets, ordered by document frequency across the corpus.

A corpus has about as many shingles as words, too many to shuffle as rows and join back. Instead, texts are grouped
into blocks and shingles are counted in hash buckets. Each block emits one packed list of distinct shingles and
partial counts per bucket, and gets back the totals for those that occur more than once. This pre-aggregation
avoids skew: however frequent a shingle is, its bucket receives it only once per block.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from tallybook.llm.batches import (
    SLICE_BYTES,
    Batches,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    split_words,
    value_counts,
)
from tallybook.llm.frames import stored

# Target bytes of input text per shingle bucket.
BUCKET_BYTES = 4 << 20
_HALF_HASH_BITS = np.uint64(32)


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than ``n_words`` is one shingle."""
    vocabulary, codes, row_ids = split_words(pc.ascii_lower(texts))
    word_hashes = np.pad(hash_strings(vocabulary)[codes], (0, n_words))
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    words_left = offsets[row_ids + 1] - np.arange(len(row_ids))
    hashes = word_hashes[: len(row_ids)]
    for step in range(1, n_words):
        hashes = np.where(
            words_left > step,
            combine_hashes(hashes, word_hashes[step : step + len(row_ids)]),
            hashes,
        )
    ends = np.minimum(
        np.maximum(offsets[1:] - n_words + 1, offsets[:-1] + 1), offsets[1:]
    )
    return [value_counts(hashes[start:end])[0] for start, end in zip(offsets, ends)]


def _compute_counter_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return each shingle's counter key: the bucket id in the high 32 bits and its slot in the low 32 bits.

    Occasional key collisions overestimate a shingle's frequency, but never cause a similar pair to be missed.
    """
    bucket = ((hashes >> _HALF_HASH_BITS) * np.uint64(buckets)) >> _HALF_HASH_BITS
    return (bucket << _HALF_HASH_BITS) | hashes.astype(np.uint32)


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary string of uint32s."""
    byte_offsets = pa.py_buffer((4 * offsets).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.astype("<u4"))],
    )


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``_pack_uint32`` output into a flat array of values and the number of values per row."""
    return (
        np.frombuffer(b"".join(packed.to_pylist()), "<u4"),
        pc.binary_length(packed).to_numpy() // 4,
    )


def _count_shingles_per_block(batches: Batches, n_words: int, buckets: int) -> Batches:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(block_ids)]):
            shingle_sets = build_shingle_sets(batch["text"][start:end], n_words)
            counter_keys, counts = value_counts(
                _compute_counter_keys(np.concatenate(shingle_sets), buckets)
            )
            bucket_ids, sizes = value_counts(counter_keys >> _HALF_HASH_BITS)
            offsets = lengths_to_offsets(sizes)
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "block": np.full(len(bucket_ids), block_ids[start]),
                    "slots": _pack_uint32(counter_keys, offsets),
                    "counts": _pack_uint32(counts, offsets),
                }
            )


def _sum_bucket_counts(lists: pa.Table) -> pa.Table:
    slots, sizes = _unpack_uint32(lists["slots"])
    inverse = np.unique(slots, return_inverse=True)[1]
    totals = np.bincount(inverse, _unpack_uint32(lists["counts"])[0])[inverse].clip(
        max=np.iinfo(np.uint32).max
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    packed = {
        "slots": _pack_uint32(slots[is_shared], offsets),
        "counts": _pack_uint32(totals[is_shared], offsets),
    }
    return pa.table(
        {"bucket": lists["bucket"], "block": lists["block"], **packed}
    ).filter(np.diff(offsets) > 0)


def _sort_block_shingles(
    texts: pa.Table, doc_freqs: pa.Table, n_words: int, buckets: int, min_shared: float
) -> pa.Table:
    slots, sizes = _unpack_uint32(doc_freqs["slots"])
    shared_keys = (
        np.repeat(doc_freqs["bucket"].to_numpy().astype(np.uint64), sizes)
        << _HALF_HASH_BITS
    ) | slots
    order = np.argsort(shared_keys)
    shared_keys = np.append(shared_keys[order], np.uint64(np.iinfo(np.uint64).max))
    totals = np.append(_unpack_uint32(doc_freqs["counts"])[0][order], 1)

    def sort_shared_by_frequency(hashes: np.ndarray) -> np.ndarray | None:
        counter_keys = _compute_counter_keys(hashes, buckets)
        indices = np.searchsorted(shared_keys, counter_keys)
        is_shared = shared_keys[indices] == counter_keys
        if is_shared.sum() < max(1, math.floor(min_shared * len(hashes))):
            return None
        return hashes[is_shared][
            np.argsort(totals[indices[is_shared]], kind="stable")
        ].view(np.int64)

    shingle_sets = build_shingle_sets(texts["text"].combine_chunks(), n_words)
    return pa.table(
        {
            "node": texts["node"],
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "shared": pa.array(
                map(sort_shared_by_frequency, shingle_sets), pa.list_(pa.int64())
            ),
        }
    )


def build_frequency_ordered_sets(
    texts: DataFrame, n_words: int, min_shared: float
) -> DataFrame:
    """Return each text's ``node``, its shingle set ``size``, and the shingles ``shared`` with other texts.

    ``shared`` is sorted by document frequency, then by hash; shingles unique to the text are omitted but would sort
    first. It is null if the shared fraction of the set is below ``min_shared``. ``texts`` must be a materialized
    table of ``text`` and ``n_bytes`` in random order, with ``node`` as the row number.
    """
    n_texts, n_bytes = texts.agg(count("*"), greatest(F.sum("n_bytes"), lit(1))).first()
    buckets = math.ceil(n_bytes / BUCKET_BYTES)
    rows_per_block = max(1, n_texts * SLICE_BYTES // n_bytes)
    blocks = texts.selectExpr(f"node DIV {rows_per_block} AS block", "node", "text")

    schema = "bucket bigint, block bigint, slots binary, counts binary"
    block_counts = blocks.drop("node").mapInArrow(
        partial(_count_shingles_per_block, n_words=n_words, buckets=buckets), schema
    )
    doc_freqs = stored(
        block_counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, schema)
    )

    def sort_block(block: pa.Table, block_doc_freqs: pa.Table) -> pa.Table:
        return _sort_block_shingles(
            block, block_doc_freqs, n_words, buckets, min_shared
        )

    cogrouped = blocks.groupBy("block").cogroup(doc_freqs.groupBy("block"))
    return cogrouped.applyInArrow(
        sort_block, "node bigint, size bigint, shared array<bigint>"
    )
