"""Tests for weighted MinHash deduplication against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludomart.llm.minhash import find_duplicate_clusters
from ludomart.llm.queries import near_duplicate_documents
from ludomart.llm.shingles import consistent_weighted_samples
from ludomart.llm.words import mix64, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    find_component_roots,
)
from tests.support import data_folder, to_sorted_tuples


def brute_force_deduplicate(rows: list[tuple[int, str | None]]) -> list[tuple]:
    rows, shingle_counts = list(dict.fromkeys(rows)), []
    for _, text in rows:
        words = (text or "").lower().split()
        shingle_counts.append(
            Counter(
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
            )
        )
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 1 + math.log(len(rows) / doc_freq, len(rows))
        for shingle, doc_freq in doc_freqs.items()
    }
    vectors = [
        {shingle: tf * idf[shingle] for shingle, tf in counts.items()}
        for counts in shingle_counts
    ]
    doc_vectors = [
        (doc_id, vector, sum(vector.values()))
        for (doc_id, _), vector in zip(rows, vectors)
        if vector
    ]
    edges = []
    for (a_id, a, a_total), (b_id, b, b_total) in combinations(doc_vectors, 2):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection / (a_total + b_total - intersection) >= 0.8 - 1e-12:
            edges.append((a_id, b_id))
    roots = find_component_roots((doc_id for doc_id, _ in rows), edges)
    return sorted((doc_id, root, doc_id == root) for doc_id, root in roots.items())


def test_split_words_matches_python_str_split():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "longer-than-eight longer-than-eighT longer-than-eight"
    ]
    words = split_words(pa.array(texts))
    expected = [word for text in texts for word in text.split()]
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert split_words(pa.array(["“Café”, x"]), marks_apart=True).lengths.tolist() == [
        3,
        5,
        4,
        1,
    ]


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(1, size + 1, dtype=np.uint64))
    weights_a, weights_b = rng.uniform(1, 9, (2, size))
    collision_rate = np.mean(
        consistent_weighted_samples(shingles, weights_a, 4000, 0)
        == consistent_weighted_samples(shingles, weights_b, 4000, 0)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_clusters_match_brute_force_with_skew_transitive_matches_and_edge_cases(spark):
    rng = random.Random(7)
    frequent_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[frequent_text] * 40,
        frequent_text.upper(),
        *(generate_text(rng, 60) for _ in range(30)),
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(90)
    ]
    rng.shuffle(texts)
    rows = [*zip(range(-5, len(texts)), texts), *[(2**62, "the very same row")] * 2]
    ids, texts = zip(*rows, (None, frequent_text))
    clusters = sorted(
        to_sorted_tuples(
            find_duplicate_clusters(
                make_documents_df(spark, texts, ids),
                tile_weight=2000,
                block_bytes=20_000,
            )
        )
    )
    assert clusters == brute_force_deduplicate(rows)
    assert 41 < max(Counter(root for _, root, _ in clusters).values()) < 131


def test_id_with_multiple_texts_merges_their_clusters(spark):
    rng = random.Random(22)
    text_a, text_b, text_c = (generate_text(rng, 150) for _ in range(3))
    rows = [
        (1, text_a),
        (2, text_b),
        (3, apply_random_edits(rng, text_a, 1)),
        (3, text_b),
        (3, None),
        (4, text_c),
    ]
    ids, texts = zip(*rows)
    clusters = sorted(
        to_sorted_tuples(find_duplicate_clusters(make_documents_df(spark, texts, ids)))
    )
    assert (
        clusters
        == brute_force_deduplicate(rows)
        == [(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_duplicates(spark, texts):
    assert to_sorted_tuples(
        find_duplicate_clusters(make_documents_df(spark, texts))
    ) == [(n, n, True) for n in range(len(texts))]


def test_near_duplicate_query_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert sorted(
        to_sorted_tuples(near_duplicate_documents(spark, data_dir))
    ) == brute_force_deduplicate(rows)
