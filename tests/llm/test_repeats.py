"""Tests for maximal repeat detection and removal against a brute-force sliding-window scan."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from ludomart.llm.queries import repeated_passages
from ludomart.llm.repeats import remove_repeats, find_repeat_groups
from ludomart.llm.stretches import find_anchors
from ludomart.llm.suffixes import find_maximal_repeats, build_suffix_array
from ludomart.llm.words import sliding_uint64_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import data_folder, to_records, to_sorted_tuples


def sliding_windows(text: bytes, size: int):
    return (
        (start, text[start : start + size]) for start in range(len(text) - size + 1)
    )


def brute_force_remove_repeats(
    rows: list[tuple[int | None, str | None]], size: int
) -> list[tuple]:
    """Return the document id, byte length, removed spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for _, window in sliding_windows(text, size):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start, window in sliding_windows(text, size):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removal_mask[start : start + size] = b"\1" * size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                remaining_bytes,
            )
        )
    return results


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate duplicated, edited, sliced, spliced and periodic texts, a third of which share one passage."""
    rng = random.Random(seed)
    base_texts = [generate_text(rng, 120) for _ in range(5)]
    passage = generate_text(rng, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *base_texts,
        *base_texts[:2],
        "b" + "a" * 60,
        "ab " * 30 + "c",
    ]
    for _ in range(25):
        base, other = rng.sample(base_texts, 2)
        start = rng.randrange(400)
        length = rng.choice((9, 12, 48, 49, 50, 51, 200))
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 6)),
            base[start : start + length] + other[start:][:length],
        ]
        texts += [
            generate_text(rng, rng.randint(0, 3)) + passage + generate_text(rng, 4)
            for _ in range(2)
        ]
        texts.append("".join(rng.choices(("xy" * 9, "xyz" * 7, "x" * 11), k=8)))
    rng.shuffle(texts)
    return texts


def test_find_maximal_repeats_matches_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        strings = [
            bytes(rng.choices(b"ab\0", k=rng.randint(1, 12)))
            for _ in range(rng.randint(1, 4))
        ]
        occurrences = defaultdict(list)
        for string_index, string in enumerate(strings):
            for size in range(2, len(string) + 1):
                for start, window in sliding_windows(string, size):
                    occurrences[window].append((string_index, start))

        def has_distinct_neighbors(positions, offset):
            neighbors = [
                (
                    strings[i][pos + offset]
                    if 0 <= pos + offset < len(strings[i])
                    else (i, pos)
                )
                for i, pos in positions
            ]
            return len(set(neighbors)) > 1

        expected = [
            (len(w), positions)
            for w, positions in occurrences.items()
            if has_distinct_neighbors(positions, -1)
            and has_distinct_neighbors(positions, len(w))
        ]
        actual = find_maximal_repeats(
            build_suffix_array(strings, [len(string) - 1 for string in strings]), 2
        )
        assert sorted(
            (size, sorted(positions)) for size, positions in actual
        ) == sorted(expected)


@pytest.mark.parametrize("size", [10, 33, 50])
def test_every_window_has_one_content_defined_anchor(size):
    text = (generate_text(random.Random(4), 3000) * 5).encode()
    anchors = find_anchors(
        sliding_uint64_windows(np.frombuffer(text, np.uint8)),
        np.array([0, len(text)]),
        size,
    )
    offset_by_window = {}
    assert (
        anchors.firsts.tolist() == [0, *(anchors.lasts[:-1] + 1)]
        and anchors.lasts[-1] == len(text) - size
    )
    for position, first, last in zip(anchors.positions, anchors.firsts, anchors.lasts):
        for start in range(first, last + 1):
            assert (
                offset_by_window.setdefault(
                    text[start : start + size], position - start
                )
                == position - start
            )


@pytest.mark.parametrize(
    ("size", "crowd", "block_bytes"),
    [(50, 10_000, 2**22), (50, 5, 4000), (13, 30, 20_000)],
)
def test_remove_repeats_matches_brute_force(spark, size, crowd, block_bytes):
    texts = generate_overlapping_texts(crowd)
    rows = [
        *zip(range(-7, len(texts)), texts),
        (2**62, texts[0]),
        *[(999, "z" * 99)] * 2,
        (None, "a" * 99),
    ]
    ids, texts = zip(*rows)
    records = to_records(
        remove_repeats(
            make_documents_df(spark, texts, ids),
            size,
            crowd=crowd,
            block_bytes=block_bytes,
        )
    )
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [(s["start"], s["end"]) for s in r["spans"]],
            r["kept"],
        )
        for r in records
    ]
    assert sorted(actual, key=str) == sorted(
        brute_force_remove_repeats(rows, size), key=str
    )
    assert {row["a.b"] for row in records} == {"clash"}


def test_group_lists_every_occurrence_of_its_maximal_repeat(spark):
    passage = generate_text(random.Random(5), 40)
    texts = [f"A{passage}B", "clean", f"CC{passage}D{passage}E", f"FFF{passage}"]
    size = len(passage.encode())
    groups_df = find_repeat_groups(make_documents_df(spark, texts))
    assert groups_df.select("group_id").distinct().count() == 1
    expected = [
        (size, 0, 0, 1),
        (size, 0, 2, 2),
        (size, 0, 2, size + 3),
        (size, 0, 3, 3),
    ]
    assert sorted(to_sorted_tuples(groups_df.drop("group_id"))) == expected


def test_groups_are_exact_repeats_and_cover_all_shared_windows(spark):
    texts = [
        text for text in generate_overlapping_texts(6) if text and len(text) < 1000
    ]
    encoded_texts = [text.encode() for text in texts]
    docs_by_window = defaultdict(set)
    groups = defaultdict(list)
    for doc_id, text in enumerate(encoded_texts):
        for _, window in sliding_windows(text, 50):
            docs_by_window[window].add(doc_id)
    covered = set()
    for group_id, length, first_doc_id, doc_id, start in to_sorted_tuples(
        find_repeat_groups(make_documents_df(spark, texts), crowd=40)
    ):
        groups[group_id].append(
            (doc_id, first_doc_id, encoded_texts[doc_id][start : start + length])
        )
        covered.update((doc_id, pos) for pos in range(start, start + length - 49))
    for group in groups.values():
        doc_ids, first_doc_ids, substrings = map(set, zip(*group))
        assert (
            len(doc_ids) > 1
            and first_doc_ids == {min(doc_ids)}
            and len(substrings) == 1
        )
    assert covered == {
        (i, pos)
        for i, text in enumerate(encoded_texts)
        for pos, w in sliding_windows(text, 50)
        if len(docs_by_window[w]) > 1
    }


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The corresponding non-ASCII characters in the two texts share one of their two UTF-8 bytes.
    shared = "0123456789" * 5
    deduped_df = remove_repeats(
        make_documents_df(spark, [f"é{shared}é", f"x©{shared}èy"]),
        whole_characters=True,
    )
    assert dict(to_sorted_tuples(deduped_df.select("doc_id", "kept"))) == {
        0: f"é{shared}é".encode(),
        1: b"xy",
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_has_no_repeats(spark, texts):
    deduped_df = remove_repeats(make_documents_df(spark, texts))
    assert to_sorted_tuples(deduped_df.select("n_bytes", "spans", "kept")) == [
        (0, [], b"")
    ] * len(texts)


def test_repeated_passages_query_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert sorted(to_sorted_tuples(repeated_passages(spark, data_dir))) == sorted(
        expected
    )


def test_removes_repeats_independently_from_texts_sharing_an_id(spark):
    rng = random.Random(21)
    passage = generate_text(rng, 40)
    original_text = generate_text(rng, 60)
    texts = [
        passage,
        f"{original_text}|{passage}",
        f"{passage}|tail",
        original_text,
        "short",
        None,
    ]
    records = to_records(
        remove_repeats(make_documents_df(spark, texts, [1, 2, 2, 2, 2, 2]))
    )
    expected = [passage, f"{original_text}|", "|tail", original_text, "short", ""]
    assert sorted(row["kept"].decode() for row in records) == sorted(expected)
