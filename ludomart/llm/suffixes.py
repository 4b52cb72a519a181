"""Build an enhanced suffix array for a few byte strings and find maximal repeats in its LCP interval tree."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for a suffix with no preceding byte, or for suffixes whose preceding bytes differ (left-diverse).
_DIVERSE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes: each one's position, preceding byte, and longest common prefix (LCP) length with the next."""

    places: list[tuple[int, int]]
    preceding: list[int]
    common: list[int]


def build_suffix_array(
    strings: Sequence[bytes], max_offsets: Sequence[int]
) -> SuffixArray:
    """Index the suffixes starting at or before each string's max offset. Positions are (string index, offset) pairs."""
    suffixes = sorted(
        (string[offset:], string_index, offset)
        for string_index, (string, max_offset) in enumerate(zip(strings, max_offsets))
        for offset in range(max_offset + 1)
    )
    return SuffixArray(
        [(string_index, offset) for _, string_index, offset in suffixes],
        [
            strings[string_index][offset - 1] if offset else _DIVERSE
            for _, string_index, offset in suffixes
        ],
        [
            *(
                _common_prefix_length(left[0], right[0])
                for left, right in pairwise(suffixes)
            ),
            0,
        ],
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def find_maximal_repeats(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and all positions of each maximal repeat, before any repeat that is a prefix of it.

    Suffixes that share a prefix form an LCP interval. The intervals form a tree, which is traversed
    bottom-up in a single pass using a stack of open intervals. An interval's prefix is always
    right-maximal. It is also left-maximal if the bytes preceding its suffixes differ.
    """
    stack = [[0, 0, _DIVERSE]]
    for rank, (prev_byte, lcp) in enumerate(
        zip(suffix_array.preceding, suffix_array.common)
    ):
        left_bound = rank
        while True:
            length, start, interval_prev_byte = top = stack[-1]
            if length < lcp:
                stack.append([lcp, left_bound, prev_byte])
                break
            prev_byte = top[2] = (
                prev_byte if prev_byte == interval_prev_byte else _DIVERSE
            )
            if length == lcp:
                break
            left_bound = stack.pop()[1]
            if length >= min_length and prev_byte == _DIVERSE:
                yield length, suffix_array.places[start : rank + 1]
