"""Byte-level BPE encoding, character offsets and decoding over Arrow batches, using the tokenizers library."""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludomart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    iter_batch_ranges,
)
from ludomart.llm.columns import map_column_in_batches, columns_except, sanitize_utf8
from ludomart.llm.vocabulary import uses_standard_pretokenizer, get_vocabulary_bytes

# Limits on each Python worker's word-to-token-ids cache: the number of words and their total size in bytes.
REMEMBERED_WORDS = 2**19
CACHE_BYTES = 2**23
BATCH_BYTES = 2**23


def encode(docs: DataFrame, tokenizer: Tokenizer, offsets: bool = False) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and token ``ids``, without truncating or adding BOS/EOS tokens.

    If ``offsets`` is true, ``starts`` and ``ends`` give each token's character span. When a character is
    split across several tokens, it is included in the span of each.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null text is treated
    as empty, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = codec_of(definition_broadcast.value)
        ids = codec.encode(texts)
        if not offsets:
            return [ids]
        batch_ranges = iter_batch_ranges(pc.binary_length(texts).to_numpy(), 2**20)
        char_spans = (
            codec.character_ranges(texts[start:end], ids[start:end])
            for start, end in batch_ranges
        )
        return [ids, *map(pa.concat_arrays, zip(*char_spans))]

    output_ddl = "ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    # Offsets triple the output size, so use smaller batches when they are requested.
    return map_column_in_batches(
        docs,
        ["doc_id"],
        sanitize_utf8(),
        encode_batch,
        output_ddl,
        BATCH_BYTES // 3 if offsets else BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the decoded ``bytes`` and ``text``, preserving all other columns.

    Characters split across tokens are reassembled. If the ids start or end mid-character, ``bytes``
    is still exact, and ``text`` has U+FFFD at that position. Null lists are treated as empty, and null
    or out-of-vocabulary ids are skipped.
    """
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        get_vocabulary_bytes(tokenizer)
    )

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        vocab = vocab_broadcast.value
        flat_ids = pc.list_flatten(ids)
        is_in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab))
        )
        data, token_offsets = flatten_bytes(
            vocab.take(pc.if_else(is_in_vocab, flat_ids, None)).fill_null(b"")
        )
        return [
            to_binary_array(
                data,
                token_offsets[
                    lengths_to_offsets(
                        pc.list_value_length(ids).fill_null(0).to_numpy()
                    )
                ],
            )
        ]

    passthrough_cols = columns_except(encoded_df, "ids", "bytes", "text")
    return map_column_in_batches(
        encoded_df, passthrough_cols, F.col("ids"), decode_batch, "bytes binary"
    ).withColumn("text", sanitize_utf8("bytes"))


@lru_cache(maxsize=1)
def codec_of(definition: str) -> "Codec":
    """Return the codec for a tokenizer definition, cached per worker for reuse across tasks."""
    return Codec(definition)


class Codec:
    """BPE encoder that caches token ids per word. Words repeat often, so this avoids most tokenizer work."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = uses_standard_pretokenizer(json.loads(definition))
        self._specials = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_sizes = pc.binary_length(
            get_vocabulary_bytes(self._tokenizer)
        ).to_numpy()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, split_offsets)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        packed_ids, word_offsets = flatten_bytes(
            word_ids.take(dict_encoded.indices[num_cached:])
        )
        num_within_budget = np.searchsorted(
            flatten_bytes(dict_encoded.dictionary)[1][1:], CACHE_BYTES
        )
        cache_size = min(num_within_budget, REMEMBERED_WORDS)
        self._words, self._word_ids = (
            dict_encoded.dictionary[:cache_size],
            word_ids[:cache_size],
        )
        return to_list_array(
            packed_ids.view(np.int32),
            word_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def character_ranges(self, texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        """Return the start (inclusive) and end (exclusive) character offsets that cover each token's bytes."""
        (data, text_offsets), (flat_ids, list_offsets) = flatten_bytes(
            texts
        ), flatten_lists(ids)
        token_offsets = lengths_to_offsets(self._token_sizes[flat_ids])
        chars_before = lengths_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(list_offsets))
        starts = chars_before[token_offsets[:-1] + 1] - 1 - text_starts
        ends = chars_before[token_offsets[1:]] - text_starts
        return [
            to_list_array(positions.astype(np.int32), list_offsets)
            for positions in (starts, ends)
        ]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find byte offsets where the pre-tokenizer splits: after a word and before a run's last whitespace."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_letter = (data | 0x20) - ord("a") < 26
            is_whitespace = (data == ord(" ")) | (data == ord("\n"))
            may_be_whitespace = (
                (data <= ord(" ")) | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
            )
            is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_split[:-2] |= is_whitespace[:-1] & ~may_be_whitespace[1:]
            # Do not split trailing whitespace, whitespace before a special token, or the special token itself.
            is_split[text_offsets - 1] = False
            for special_token in self._specials:
                for start in _find_occurrences(data.tobytes(), special_token):
                    is_split[max(start - 1, 0) : start + len(special_token)] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed int32 values."""
        word_offsets = flatten_bytes(words)[1]
        id_batches = [np.empty(0, np.int32)]
        for start, end in iter_batch_ranges(np.diff(word_offsets), 2**12):
            word_batch = words[start:end].cast(pa.string()).to_pylist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        token_offsets = lengths_to_offsets(self._token_sizes[ids])
        if token_offsets[-1] != word_offsets[-1]:
            raise ValueError("the tokenizer does not keep every byte of a text")
        return to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))


def _find_occurrences(data: bytes, pattern: bytes) -> Iterator[int]:
    start = -1
    while (start := data.find(pattern, start + 1)) >= 0:
        yield start
