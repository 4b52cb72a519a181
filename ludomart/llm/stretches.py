"""Extract candidate duplicate segments from a corpus, keyed so that all occurrences of a repeat group together.

Each window of the minimum repeat length has a content-defined anchor, a substring of just over half
its size. Identical windows therefore have identical anchors. Adjacent windows usually share one, so only
about one position in fifteen starts an anchor. A hash aggregation finds anchors shared across documents.

A shared anchor is a *follower* if it is always preceded by the same anchor at the same distance.
Otherwise it is the *leader* of a segment, which extends through its followers. Two identical windows lie
in segments with the same leader, and those segments match from the leader to the end of the window. It is
therefore enough to compare segments with the same leader, and only suffixes that start at or before it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import flatten_bytes, run_starts
from ludomart.llm.census import HashAggregation
from ludomart.llm.words import HASH_MULTIPLIER, sliding_uint64_windows, mix64

MIN_WINDOW = 10
# Segments are split at hash-selected anchors so that each has about this many anchors across all its occurrences.
GROUP_ANCHORS = 2**16

_SCHEMA = (
    "leader long, lead long, crowded boolean, content binary, "
    "doc_ids array<long>, versions array<long>, starts array<long>"
)
_UNIQUE, _FOLLOWS, _LEADS, _CROWDED = range(4)
_ANCHOR_STAT_DTYPES = {
    "occurrences": np.uint16,
    "links": np.uint64,
    "surroundings": np.uint8,
}
_CHUNK_SIZE = 2**15


class Anchors(NamedTuple):
    """Anchors in text order: hash, position, text index, and the starts of the first and last windows selecting each."""

    hashes: np.ndarray
    positions: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def find_shared_segments(
    docs: DataFrame, window: int, crowd: int, block_bytes: int
) -> DataFrame:
    """Return one row per distinct segment per block, with its occurrences in ``doc_ids``, ``versions`` and ``starts``.

    ``lead`` is the offset of the ``leader`` in ``content``. An anchor that occurs more than ``crowd``
    times, and not always in the same context, becomes its own segment and is flagged as ``crowded``.
    """
    if not MIN_WINDOW <= window <= _CHUNK_SIZE:
        raise ValueError(
            f"the least length of a repeat must be from {MIN_WINDOW} to {_CHUNK_SIZE} bytes"
        )
    aggregation = HashAggregation(
        _ANCHOR_STAT_DTYPES,
        np.uint8,
        partial(_compute_anchor_stats, window=window),
        partial(_classify_anchors, crowd=crowd),
    )
    chunks_df = _split_texts(docs, block_bytes // 4 + 1, window)
    return aggregation.take(
        chunks_df, partial(_extract_segments, window=window), _SCHEMA, block_bytes
    )


def _split_texts(docs: DataFrame, size: int, window: int) -> DataFrame:
    """Split texts into overlapping chunks at ``base`` offsets to bound block size. Each window is in exactly one."""
    chunk_offsets = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.length("text") - window, F.lit(0)), F.lit(size)
        )
    )
    return docs.withColumn("base", chunk_offsets).withColumn(
        "text", F.substring("text", F.col("base") + 1, size + window - 1)
    )


def find_anchors(byte_ngrams: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find mod-minimizers: the offset of each window's smallest 7- or 8-byte seed, modulo the anchor position count."""
    num_positions = _count_anchor_positions(window)
    seed_multiplier = HASH_MULTIPLIER << np.uint64(8 * (1 - window % 2))
    runs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(byte_ngrams) - window + 1, _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, len(byte_ngrams) - window + 1 - start)
        indices = np.arange(size + 2 * num_positions - 1, dtype=np.uint32)
        minimizers = (
            byte_ngrams[start : start + len(indices)] * seed_multiplier >> 48
        ).astype(np.uint32) << 16 | indices
        while len(minimizers) > size:
            step = min(len(indices) - len(minimizers) + 1, len(minimizers) - size)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        selected = minimizers & 0xFFFF
        selected -= (selected - indices[:size] >= num_positions) * np.uint32(
            num_positions
        )
        first_starts = run_starts(selected)
        runs.append(np.stack((first_starts, selected[first_starts])) + start)
    runs = np.concatenate(runs, axis=1)
    first_starts, positions = runs[:, run_starts(runs[1])]
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    last_starts = np.minimum(
        np.append(first_starts, len(byte_ngrams))[1:] - 1,
        offsets[text_indices + 1] - window,
    )
    first_starts = np.maximum(first_starts, offsets[text_indices])
    in_bounds = first_starts <= last_starts
    hashes = _anchor_hashes(byte_ngrams, positions[in_bounds], window)
    return Anchors(
        hashes,
        positions[in_bounds],
        text_indices[in_bounds],
        first_starts[in_bounds],
        last_starts[in_bounds],
    )


def _count_anchor_positions(window: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return (window - 6) // 2


def _anchor_hashes(
    byte_ngrams: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    last_offset = window - _count_anchor_positions(window) + 1 - 8
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes = mix64(hashes + byte_ngrams[positions + offset])
    return hashes


def _compute_anchor_stats(block: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash, occurrence count (1 if in only one text), and predecessor and context fingerprints."""
    content, offsets = flatten_bytes(block["text"])
    byte_ngrams = sliding_uint64_windows(content)
    hashes, positions, text_indices, first_starts, last_starts = find_anchors(
        byte_ngrams, offsets, window
    )
    links = (
        mix64(np.roll(hashes, 1) + np.diff(positions, prepend=0).astype(np.uint64))
        + hashes
    )
    links[run_starts(text_indices)] = 0
    context_hashes = _anchor_hashes(byte_ngrams, first_starts, window) + _anchor_hashes(
        byte_ngrams, last_starts + _count_anchor_positions(window) - 1, window
    )
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    in_one_text = _common_value_per_run(text_indices[order] + 1, starts) > 0
    occurrences = np.where(
        in_one_text, 1, np.diff(starts, append=len(order)).clip(max=2**16 - 1)
    )
    return (
        hashes[order[starts]],
        occurrences,
        _common_value_per_run(links[order], starts),
        _common_value_per_run(context_hashes[order] % 255 + 1, starts),
    )


def _common_value_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each run's value if all its elements are equal, otherwise 0."""
    min_values = np.minimum.reduceat(values, starts)
    return min_values * (min_values == np.maximum.reduceat(values, starts))


def _classify_anchors(
    starts: np.ndarray,
    occurrences: np.ndarray,
    links: np.ndarray,
    surroundings: np.ndarray,
    crowd: int,
) -> np.ndarray:
    total = np.add.reduceat(occurrences, starts, dtype=np.uint64)
    common_link = _common_value_per_run(links, starts)
    is_crowded = (total > crowd) & (_common_value_per_run(surroundings, starts) == 0)
    is_leader = common_link % np.maximum(GROUP_ANCHORS // total, 16) == 0
    return np.select(
        (total == 1, is_crowded, is_leader), (_UNIQUE, _CROWDED, _LEADS), _FOLLOWS
    )


def _extract_segments(block: pa.Table, answers: np.ndarray, window: int) -> pa.Table:
    content, offsets = flatten_bytes(block["text"])
    hashes, positions, text_indices, first_starts, last_starts = find_anchors(
        sliding_uint64_windows(content), offsets, window
    )
    roles = answers[np.unique(hashes, return_inverse=True)[1]]
    boundaries = np.flatnonzero((roles != _FOLLOWS) | (np.roll(roles, 1) == _CROWDED))
    is_shared = roles[boundaries] != _UNIQUE
    leaders = boundaries[is_shared]
    last_anchors = np.append(boundaries, len(roles))[1:][is_shared] - 1
    starts = first_starts[leaders]
    ends = last_starts[last_anchors] + window
    segment_cols = {
        "leader": hashes[leaders].view(np.int64),
        "lead": positions[leaders] - starts,
        "crowded": roles[leaders] == _CROWDED,
        "content": pa.array(
            [content[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        ),
    }
    offset_shifts = block["base"].to_numpy() - offsets[:-1]
    occurrence_cols = {
        "doc_ids": block["doc_id"].take(text_indices[leaders]),
        "versions": block["version"].take(text_indices[leaders]),
        "starts": starts + offset_shifts[text_indices[leaders]],
    }
    grouped = pa.table(segment_cols | occurrence_cols).group_by(
        list(segment_cols), use_threads=False
    )
    return grouped.aggregate(
        [(name, "list") for name in occurrence_cols]
    ).rename_columns([*segment_cols, *occurrence_cols])
