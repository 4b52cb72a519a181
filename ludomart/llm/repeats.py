"""Exact substring deduplication: find byte strings shared across documents and keep them only in the first.

A sparse suffix array over the corpus is partitioned by the segment anchors (``leader``) from ``stretches``.
A task builds the suffix array and longest common prefix (LCP) array for one anchor at a time, then scans
the LCP interval tree for maximal repeats. Hashes only select candidates; every repeat is found by
comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)
from ludomart.llm.census import BLOCK_BYTES, deduplicate_texts
from ludomart.llm.columns import map_column_in_batches, columns_except, utf8_bytes
from ludomart.llm.runtime import workspace
from ludomart.llm.stretches import find_shared_segments
from ludomart.llm.suffixes import find_maximal_repeats, build_suffix_array
from ludomart.operators.joins import lookup_join
from ludomart.scratch import materialize

# Maximum number of segments with the same anchor that are compared in one task.
HOT_ANCHOR_THRESHOLD = 10_000

_REPEATS_SCHEMA = "digest binary, repeats array<struct<offset: long, length: long, group_id: long, first_doc_id: long>>"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


class _Entry(NamedTuple):
    """A distinct string in the suffix array, with the minimum and maximum ids of the documents containing it."""

    leader: int
    lead: int
    content: bytes
    first_doc_id: int
    last_doc_id: int
    digest: bytes


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least ``min_bytes`` shared by two or more documents.

    Each row has the repeat's ``group_id``, ``length`` and ``first_doc_id``, and the occurrence's ``doc_id`` and
    ``start`` byte offset. Long or frequent repeats are split into overlapping groups: a new group starts where
    other texts begin to match, and wherever a task would otherwise get too much data. Together the occurrences
    cover exactly the substrings of length ``min_bytes`` found in multiple documents. Duplicate rows count once.
    """
    with workspace(docs.sparkSession) as persist_result:
        occurrences = _find_repeat_occurrences(
            docs, min_bytes, crowd, block_bytes, later_only=False
        )
        start = (F.col("start") + F.col("offset")).alias("start")
        repeats = occurrences.select("doc_id", "start", F.inline("repeats"))
        return persist_result(
            repeats.select("group_id", "length", "first_doc_id", "doc_id", start)
        )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    ``text`` is replaced by ``n_bytes``, the merged removed ``spans`` (``start`` and ``end`` byte offsets),
    and the remaining bytes in ``kept``. Other columns pass through unless they have one of these names.
    Matching runs on the original input, not on the text left after removal. With ``whole_characters``,
    spans are extended to character boundaries so that valid UTF-8 stays valid.

    Null text is treated as empty, and repeats within a single document are kept. Each input row yields one
    output row. Rows sharing a ``doc_id`` are not deduplicated against each other, and each is matched on its
    own text. Rows with a null ``doc_id`` keep all their text and do not affect other rows.
    """
    doc_id, start = F.col("doc_id"), F.col("start")

    def make_span(offset: Column, length: Column) -> Column:
        return F.struct(
            (start + offset).alias("start"), (start + offset + length).alias("end")
        )

    # Identical segments share a leaf of the tree. Copies in later documents are removed whole, so the
    # leaf's ancestors can be skipped for them.
    earlier_repeats = F.filter("repeats", lambda repeat: repeat.first_doc_id < doc_id)
    duplicate_spans = F.when(
        doc_id > F.col("first_holder"), F.array(make_span(F.lit(0), F.col("size")))
    ).otherwise(
        F.transform(
            earlier_repeats, lambda repeat: make_span(repeat.offset, repeat.length)
        )
    )
    with workspace(docs.sparkSession) as persist_result:
        occurrences = _find_repeat_occurrences(
            docs, min_bytes, crowd, block_bytes, later_only=True
        )
        spans = occurrences.select(
            "doc_id", "version", F.explode(duplicate_spans).alias("span")
        )
        spans_by_doc = persist_result(
            spans.groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans"))
        )
    passthrough = F.struct(
        *columns_except(docs, "text", "n_bytes", "spans", "kept")
    ).alias("given")
    docs_with_spans = lookup_join(
        docs.select(passthrough, *_versioned_text()), spans_by_doc, "doc_id", "version"
    )
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    return map_column_in_batches(
        docs_with_spans,
        ["given.*"],
        F.struct("text", "spans"),
        remove_spans,
        _RESULT_SCHEMA,
    )


def _versioned_text() -> list[Column]:
    """Return ``doc_id``, ``text`` as bytes, and a ``version`` hash that distinguishes texts sharing an id."""
    return [
        F.col("doc_id").cast("long"),
        utf8_bytes().alias("text"),
        F.xxhash64(utf8_bytes()).alias("version"),
    ]


def _find_repeat_occurrences(
    docs: DataFrame, min_bytes: int, crowd: int, block_bytes: int, later_only: bool
) -> DataFrame:
    """Return one row per occurrence of a segment that contains repeats.

    ``doc_id``, ``version`` and ``start`` locate the occurrence. ``size``, ``repeats`` and ``first_holder``
    (the smallest ``doc_id`` containing it) describe the segment.
    """
    texts = deduplicate_texts(
        docs.select(*_versioned_text()).filter("doc_id IS NOT NULL")
    )
    segments = materialize(
        find_shared_segments(texts, min_bytes, crowd, block_bytes).withColumns(
            {
                "stretch": _digest("leader", "lead", "crowded"),
                "first_holder": F.array_min("doc_ids"),
            }
        )
    )
    split_segments = materialize(_split_hot_segments(segments, min_bytes))
    entries = split_segments.groupBy("leader", "lead", "content").agg(
        *_doc_id_bounds("first_doc_id", "last_doc_id")
    )
    entry_repeats = (
        entries.repartition("leader")
        .sortWithinPartitions("leader")
        .withColumn("digest", _digest("leader", "lead"))
        .mapInArrow(
            partial(_scan_for_repeats, min_bytes=min_bytes, later_only=later_only),
            _REPEATS_SCHEMA,
        )
    )
    shifted_repeats = F.transform(
        "repeats",
        lambda repeat: repeat.withField("offset", repeat.offset + F.col("shift")),
    )
    segment_entries = split_segments.select(
        "stretch", "shift", _digest("leader", "lead").alias("digest")
    )
    segment_repeats = (
        lookup_join(segment_entries, entry_repeats, "digest", how="inner")
        .groupBy("stretch")
        .agg(F.flatten(F.collect_list(shifted_repeats)).alias("repeats"))
    )
    occurrence_cols = ("doc_ids", "versions", "starts")
    segment_metadata = segments.select(
        "stretch", *occurrence_cols, "first_holder", F.length("content").alias("size")
    )
    occurrences = F.inline(F.arrays_zip(*occurrence_cols)).alias(
        "doc_id", "version", "start"
    )
    return lookup_join(
        segment_metadata, segment_repeats, "stretch", how="inner"
    ).select(occurrences, "size", "first_holder", "repeats")


def _digest(*keys: str) -> Column:
    payload = F.concat(
        F.concat_ws(",", *keys, F.lit("")).cast("binary"), F.col("content")
    )
    return F.unhex(F.substring(F.sha2(payload, 256), 1, 32))


def _doc_id_bounds(first: str | Column, last: str | Column) -> list[Column]:
    return [F.min(first).alias("first_doc_id"), F.max(last).alias("last_doc_id")]


def _split_hot_segments(segments: DataFrame, window: int) -> DataFrame:
    """Deduplicate segments and split those with a hot anchor into sliding windows, each anchored by its own hash."""
    grouped = segments.groupBy("stretch", "leader", "lead", "crowded", "content")
    is_hot = F.col("crowded")
    content = F.col("content")
    shifts = F.sequence(
        F.lit(0), F.when(is_hot, F.length(content) - window).otherwise(0)
    )
    window_content = F.substring(content, F.col("shift") + 1, window)
    return (
        grouped.agg(*_doc_id_bounds("first_holder", F.array_max("doc_ids")))
        .withColumn("shift", F.explode(shifts))
        .withColumns(
            {
                "leader": F.when(is_hot, F.xxhash64(window_content)).otherwise(
                    F.col("leader")
                ),
                "lead": F.when(is_hot, 0).otherwise(F.col("lead")),
                "content": F.when(is_hot, window_content).otherwise(content),
            }
        )
    )


def _scan_for_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, later_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the ``repeats`` of each entry that has any. The input must be sorted by anchor (``leader``)."""
    entries = (
        _Entry(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    anchor_groups = (
        list(group) for _, group in groupby(entries, lambda entry: entry.leader)
    )
    results = (
        item
        for group in anchor_groups
        for item in _find_cross_document_repeats(group, min_bytes, later_only).items()
    )
    while result_batch := list(islice(results, 4096)):
        fields = (
            np.array(
                [repeat for _, repeats in result_batch for repeat in repeats], np.int64
            )
            .reshape(-1, 4)
            .T
        )
        repeats = pa.StructArray.from_arrays(
            list(fields), ["offset", "length", "group_id", "first_doc_id"]
        )
        offsets = lengths_to_offsets([len(repeats) for _, repeats in result_batch])
        yield pa.record_batch(
            {
                "digest": [digest for digest, _ in result_batch],
                "repeats": to_list_array(repeats, offsets),
            }
        )


def _find_cross_document_repeats(
    entries: list[_Entry], min_bytes: int, later_only: bool
) -> dict[bytes, list[tuple]]:
    """Return the repeats shared across documents, keyed by entry digest.

    With ``later_only``, return only each suffix's longest match in an earlier document.
    """
    # An entry found in several documents is added twice, which is enough to detect it as a repeat.
    members = [
        (entry, doc_id)
        for entry in entries
        for doc_id in {entry.first_doc_id, entry.last_doc_id}
    ]
    last_starts = [
        min(entry.lead, len(entry.content) - min_bytes) for entry, _ in members
    ]
    suffix_array = build_suffix_array(
        [entry.content for entry, _ in members], last_starts
    )
    repeats_by_digest = {}
    seen = set()
    for length, positions in find_maximal_repeats(suffix_array, min_bytes):
        doc_ids = [members[member_idx][1] for member_idx, _ in positions]
        if (first_doc_id := min(doc_ids)) == max(doc_ids):
            continue
        member_idx, offset = positions[0]
        content = members[member_idx][0].content[offset : offset + length]
        group_id = (
            int.from_bytes(blake2b(content, digest_size=8).digest(), signed=True)
            ^ entries[0].leader
        )
        for position, doc_id in zip(positions, doc_ids):
            if not later_only or doc_id > first_doc_id:
                entry, offset = members[position[0]][0], position[1]
                if (
                    key := position if later_only else (entry.digest, offset, length)
                ) not in seen:
                    seen.add(key)
                    repeats_by_digest.setdefault(entry.digest, []).append(
                        (offset, length, group_id, first_doc_id)
                    )
    return repeats_by_digest


def _remove_spans(marked: pa.StructArray, whole_characters: bool) -> list:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    texts, spans = marked.flatten()
    content, offsets = flatten_bytes(texts)
    text_indices = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        field.to_numpy() + offsets[text_indices]
        for field in pc.list_flatten(spans).flatten()
    )
    if whole_characters:
        is_continuation = np.append(content & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts, ends, text_indices = (
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
        text_indices[is_run_start],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    run_lengths = np.diff(
        np.stack((starts, ends), axis=1).ravel(), prepend=0, append=len(content)
    )
    kept_bytes = content[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return [
        np.diff(offsets),
        to_list_array(merged_spans, span_offsets),
        to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    ]
