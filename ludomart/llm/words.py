"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludomart.llm.arrays import lengths_to_offsets, flatten_bytes, expand_ranges

SPACE, LETTER, MARK = range(3)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_windows(buffer: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((buffer, np.zeros(8, np.uint8)))
    return np.ndarray(len(buffer), "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """The words of a batch of texts, in order. ``bounds`` holds the word offsets that delimit each text."""

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        hashes = mix64(self._read(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        tail_chunk_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_chunk_counts)
        offsets = 8 * expand_ranges(np.ones_like(tail_chunk_counts), tail_chunk_counts)
        tail_chunks = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_chunks + offsets.astype(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(tail_chunk_counts)[:-1],
        )
        return mix64(hashes)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``size``-byte prefix hashes of words at least that long. Requires ``size <= 8``."""
        word_indices = np.flatnonzero(self.lengths >= size)
        return word_indices, mix64(
            self._read(self.starts[word_indices], size) * HASH_MULTIPLIER
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self.eights[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def split_words(texts: pa.Array | pa.ChunkedArray, marks_apart: bool = False) -> Words:
    """Split valid UTF-8 on whitespace. With ``marks_apart``, runs of punctuation and symbols are separate words."""
    buffer, text_offsets = flatten_bytes(texts)
    char_classes = _classify_bytes(buffer)
    if not marks_apart:
        char_classes = np.minimum(char_classes, LETTER)
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(char_classes[boundaries[:-1]] != SPACE)
    starts = boundaries[word_runs]
    return Words(
        sliding_uint64_windows(buffer),
        starts,
        boundaries[word_runs + 1] - starts,
        np.searchsorted(starts, text_offsets),
    )


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word n-grams and the offsets that delimit each text.

    A text with at least one but fewer than ``size`` words yields a single n-gram of all its words.
    """
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(word_hashes) + (size - 1) * (len(word_counts) + 1), np.uint64)
    padded[expand_ranges(starts, word_counts)] = word_hashes
    combined = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        combined = combined * HASH_MULTIPLIER + padded[shift : shift + len(combined)]
    ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return mix64(combined[expand_ranges(starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


@cache
def _character_classes() -> np.ndarray:
    """Build the character class lookup table for code points of up to three UTF-8 bytes."""
    char_classes = (
        (
            SPACE
            if character.isspace()
            else LETTER if unicodedata.category(character)[0] in "LMN" else MARK
        )
        for character in map(chr, range(2**16))
    )
    return np.fromiter(char_classes, np.uint8)


def _classify_bytes(buffer: np.ndarray) -> np.ndarray:
    """Return the character class for each byte. Four-byte characters, mostly emoji, are classified as ``MARK``."""
    class_table = _character_classes()
    char_classes = np.frombuffer(
        bytearray(buffer).translate(class_table[:128].tobytes() + bytes([MARK]) * 128),
        np.uint8,
    )
    lead_offsets = np.flatnonzero((buffer >= 0xC0) & (buffer < 0xF0))
    for size, starts in (
        (2, lead_offsets[buffer[lead_offsets] < 0xE0]),
        (3, lead_offsets[buffer[lead_offsets] >= 0xE0]),
    ):
        code_points = buffer[starts].astype(np.int32) & 0x7F >> size
        for offset in range(1, size):
            code_points = code_points << 6 | buffer[starts + offset] & 0x3F
        char_classes[starts[:, None] + np.arange(size)] = class_table[code_points][
            :, None
        ]
    return char_classes
