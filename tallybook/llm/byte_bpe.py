"""Byte-level BPE: encode text to token ids with the tokenizers library, and decode ids to the original bytes.

The library merges characters, so each byte is mapped to a unique printable character. Decoding inverts that
mapping and concatenates all token bytes before decoding them as UTF-8, since a token may end mid-character.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tallybook.llm.batches import Kernel, lengths_to_offsets, with_kernel_columns

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Limits on the number of words cached per task and the number passed to the tokenizer per call.
WORD_CACHE_SIZE = 400_000
WORDS_PER_CALL = 2_000
TOKEN_ID_DTYPE = np.dtype("<u4")


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous data buffer and zero-based offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _strings_from_buffers(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def _pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return _strings_from_buffers(
        ids.astype(TOKEN_ID_DTYPE), TOKEN_ID_DTYPE.itemsize * bounds, pa.binary()
    )


def _to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), values.astype(np.int32, copy=False)
    )


def _build_decode_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    char_to_byte = {
        character: byte for byte, character in enumerate(bytes_to_unicode())
    }
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = bytes(map(char_to_byte.get, token))
    return pa.array(token_bytes, pa.binary())


def _decode(sequences: pa.Array, token_bytes: pa.Array) -> pa.Array:
    if pa.types.is_list(sequences.type):
        ids = sequences.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    else:
        data, byte_bounds = _strings_to_buffers(sequences.fill_null(b""))
        bounds, remainders = divmod(byte_bounds, TOKEN_ID_DTYPE.itemsize)
        if remainders.any():
            raise ValueError("packed ids must be whole 32-bit numbers")
        ids = data.view(TOKEN_ID_DTYPE)
    unk_id = len(token_bytes) - 1
    data, token_bounds = _strings_to_buffers(
        token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    return _strings_from_buffers(data, token_bounds[bounds], pa.binary())


class _CachingEncoder:
    """Per-task encoder. Most words repeat, so it caches token ids by word and only tokenizes cache misses."""

    def __init__(self, tokenizer_json: str, token_bytes: pa.Array):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.token_sizes = pc.binary_length(token_bytes).to_numpy()
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _token_bounds(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(self.token_sizes[ids])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self.words) > WORD_CACHE_SIZE:
            self._forget()
        cache_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        flat_ids = []
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = misses[start : start + WORDS_PER_CALL].to_pylist()
            flat_ids += self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        new_ids = _to_list_array(
            ids,
            np.searchsorted(self._token_bounds(ids), _strings_to_buffers(misses)[1]),
        )
        self.words, self.word_ids = pa.concat_arrays(
            [self.words, misses]
        ), pa.concat_arrays([self.word_ids, new_ids])
        return self.word_ids.take(cache_indices)

    def encode(self, texts: pa.Array, offsets: bool, packed: bool) -> list[pa.Array]:
        data, text_bounds = _strings_to_buffers(texts)
        # The pre-tokenizer always splits between visible ASCII and following whitespace, and before a space that
        # precedes visible ASCII. Words split at these boundaries get the same ids in isolation as in context.
        is_visible = (data > 32) & (data < 127)
        is_space = data == 32
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 10))[1:]
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        is_boundary[text_bounds] = True
        words = _strings_from_buffers(
            data, np.flatnonzero(is_boundary), pa.string()
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices).flatten().to_numpy()

        token_bounds = self._token_bounds(ids)
        bounds = np.searchsorted(token_bounds, text_bounds)
        columns = [
            (_pack_token_ids if packed else _to_list_array)(ids, bounds),
            pa.array(np.diff(bounds)),
        ]
        if offsets:
            char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
            text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
            columns.append(
                _to_list_array(
                    char_offsets[token_bounds[:-1] + 1] - 1 - text_starts, bounds
                )
            )
            columns.append(
                _to_list_array(char_offsets[token_bounds[1:]] - text_starts, bounds)
            )
        return columns


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one Base64-encoded token and its rank per line.

    The file is read once on the driver, by default from the ``TOKENIZER_DIR`` directory. Text is pre-tokenized
    with the GPT-2 pattern, and there are no special tokens.
    """

    def __init__(self, ranks_path: str | os.PathLike | None = None):
        path = (
            Path(ranks_path)
            if ranks_path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
        )
        byte_to_char = bytes_to_unicode()
        lines = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        if not ranks.keys() >= set(byte_to_char):
            raise ValueError(f"{path} lacks a token for some byte")
        # Rank files have no merge list: any pair that forms a known token can merge, ordered by that token's rank.
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(ranks, key=ranks.get)
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self.tokenizer = Tokenizer(
            models.BPE(ranks, merges, cache_capacity=0, ignore_merges=True)
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.token_bytes = _build_decode_table(self.tokenizer)

    def encode(
        self,
        docs: DataFrame,
        offsets: bool = False,
        packed: bool = False,
        decoded: bool = False,
    ) -> DataFrame:
        """Tokenize ``text`` without truncation, adding the token ``ids`` and their count ``n_tokens``.

        The ids are an array or, if ``packed``, little-endian 32-bit integers as stored in training shards. With
        ``offsets``, ``starts`` and ``ends`` hold each token's code point offsets; a character split across tokens
        is included in each token's span. Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD.
        Rows are encoded independently, so duplicate rows get the same ids.

        With ``decoded``, the ids are also decoded to bytes in a ``decoded`` column in the same pass. This uses half
        as many Python workers as chaining a separate ``decode`` call.
        """
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (self.tokenizer.to_str(), self.token_bytes)
        )

        def make_kernel() -> Kernel:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer_json, token_bytes = broadcast_vocab.value
            encoder = _CachingEncoder(tokenizer_json, token_bytes)

            def encode_batch(texts: pa.Array) -> list[pa.Array]:
                columns = encoder.encode(texts, offsets, packed)
                return (
                    [*columns, _decode(columns[0], token_bytes)] if decoded else columns
                )

            return encode_batch

        output_ddl = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        if offsets:
            output_ddl += ", starts array<int>, ends array<int>"
        if decoded:
            output_ddl += ", decoded binary"
        return with_kernel_columns(docs, "text", make_kernel, output_ddl)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode packed or array ``ids``, adding the bytes as ``decoded`` and the string as ``decoded_text``.

        A slice of a longer sequence may start or end mid-character: the bytes keep the partial character, while the
        string replaces it with U+FFFD. An unknown or null id becomes U+FFFD in both. A null sequence decodes as empty.
        """
        broadcast_vocab = df.sparkSession.sparkContext.broadcast(self.token_bytes)

        def decode_batch(sequences: pa.Array) -> list[pa.Array]:
            return [_decode(sequences, broadcast_vocab.value)]

        decoded_df = with_kernel_columns(
            df, "ids", lambda: decode_batch, "decoded binary"
        )
        return decoded_df.withColumn(
            "decoded_text", make_valid_utf8(col("decoded").cast("string"))
        )
