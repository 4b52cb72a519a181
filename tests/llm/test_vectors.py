"""Tests for embedding deduplication and top-k search against brute-force inner products."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ludomart.catalog import statement_of
from ludomart.llm.codes import quantize, rotate
from ludomart.llm.embeddings import IvfIndexConfig, find_embedding_duplicates
from ludomart.llm.queries import near_duplicate_embeddings, nearest_embeddings
from ludomart.llm.search import Shard, embeddings_to_terms, search_top_k
from tests.llm.corpora import find_component_roots
from tests.support import assert_frames_equal, data_folder, run_sql, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int, node string"
TERMS_SCHEMA = "id long, terms array<int>, weights array<long>"


def generate_clustered_vectors(
    count: int, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vectors with within-cluster cosine similarity near the threshold, plus skewed labels."""
    rng = np.random.default_rng(9)
    cluster_ids = rng.integers(num_clusters, size=count)
    vectors = (
        rng.normal(size=(num_clusters, 64))[cluster_ids]
        + rng.normal(size=(count, 64)) * 0.27
    )
    vectors[: count // 10] = vectors[-1]
    return vectors * rng.choice([1, 2, 0.125], size=(count, 1)), (
        rng.random(count) < 0.2
    ).astype(int)


def brute_force_links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def make_embeddings_df(spark, vectors, labels):
    rows = [
        (vec_id, *row, "clash")
        for vec_id, row in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    return spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)


def test_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 20))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    errors = []
    for seed in range(600):
        rotated = rotate(pair, seed)
        codes = quantize(rotated[:1])
        errors.append(codes.estimates(rotated[1:]).item() - 0.93)
        assert abs(errors[-1]) < codes.margins(0.93, 64, 4.0).item() < 0.2
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))


def test_links_match_brute_force_across_cells_and_tiles(spark):
    vectors, labels = generate_clustered_vectors(500, 30)
    links = brute_force_links(vectors, labels)
    roots = find_component_roots(range(len(links)), zip(*np.nonzero(links)))
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels),
        index=IvfIndexConfig(cell_rows=100, tile_rows=64),
    )
    assert sorted(to_sorted_tuples(result_df)) == [
        (n, links[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_finds_all_links_for_small_clusters_across_many_cells(spark):
    vectors, labels = (array[400:] for array in generate_clustered_vectors(4000, 1500))
    expected = brute_force_links(vectors, labels).sum(axis=1)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), index=IvfIndexConfig(cell_rows=25)
    )
    counts = np.array([row[1] for row in sorted(to_sorted_tuples(result_df))])
    assert (counts == expected).all() and expected.sum() > 1100


@pytest.mark.parametrize("size", [3, 64, 200])
def test_finds_all_links_for_near_duplicates_across_many_cells(spark, size):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(900, size))
    labels = np.zeros(900, int)
    vectors[:600] = vectors[0] + rng.normal(size=(600, size)) * 0.2
    links = brute_force_links(vectors, labels)
    roots = find_component_roots(range(len(links)), zip(*np.nonzero(links)))
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), index=IvfIndexConfig(cell_rows=10)
    )
    assert sorted(to_sorted_tuples(result_df)) == [
        (n, links[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1, None) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(n, [1.0, 2.0], None, None) for n in (6, 7)] + [
        (8, [1.0, 2.0, 0.0], 1, None),
        (9, [1.0, 2.0], 2, None),
    ]
    singletons = sorted((row[0], 0, row[0], True) for row in rows)
    scales = (1, 1.0), (1, 1.0), (2, 1e300), (3, 1e-300), (None, 1.0)
    rows += [(vec_id, [scale, 2 * scale], 1, None) for vec_id, scale in scales]
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert sorted(to_sorted_tuples(result_df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def brute_force_matches(rows, queries, k):
    matches = []
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scores = [
            (-sum(query.get(t, 0) * w for t, w in zip(*row[1:])), row[0])
            for row in rows
            if row[0] != query_id
        ]
        matches += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def generate_sparse_rows(
    rng: random.Random, count: int, min_weight: int
) -> list[tuple]:
    term_lists = (
        sorted({int(rng.paretovariate(0.6)) % 99 for _ in range(rng.randint(0, 14))})
        for _ in range(count)
    )
    return [
        (n, terms, [rng.randint(min_weight, 1 + term // 3) for term in terms])
        for n, terms in enumerate(term_lists)
    ]


def make_shard(rows) -> Shard:
    return Shard.of(
        pa.table(dict(zip(("id", "terms", "weights"), map(list, zip(*rows)))))
    )


@pytest.mark.parametrize("lowest", [1, -3])
def test_maxscore_is_exact_with_ties_and_negative_weights_and_skips_postings(
    lowest, monkeypatch
):
    rows = generate_sparse_rows(random.Random(10), 400, lowest)
    probe_sizes = []
    original_probe = Shard._probe
    monkeypatch.setattr(
        Shard,
        "_probe",
        lambda *args: probe_sizes.append(len(args[2])) or original_probe(*args),
    )
    shard, matches = make_shard(rows), []
    for query_id, terms, weights in rows[:150]:
        top_k = zip(
            *shard.best(np.array(terms, int), np.array(weights, int), 5, query_id)
        )
        matches += [(query_id, rank, *match) for rank, match in enumerate(top_k, 1)]
    assert matches == brute_force_matches(rows, rows[:150], 5)
    assert len(probe_sizes) > 150 and np.median(probe_sizes) < len(rows) / 10


def test_scores_stay_exact_when_partial_sums_would_overflow():
    large_weight = 2**40
    shard = make_shard(
        [
            (1, [0, 1], [large_weight, 1 - large_weight]),
            (2, [0, 1], [large_weight, large_weight]),
            (3, [0], [2]),
        ]
    )
    ids, scores = shard.best(
        np.array([0, 1]), np.array([large_weight, large_weight]), 3, without=0
    )
    assert list(zip(ids, scores)) == [
        (2, 2**63 - 1),
        (3, 2 * large_weight),
        (1, large_weight),
    ]


def test_sharded_search_matches_brute_force(spark):
    rows = generate_sparse_rows(random.Random(11), 300, -2)
    corpus_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, [1], [9]), (900, [1], [None]), (901, None, [])],
        TERMS_SCHEMA,
    )
    result_df = search_top_k(
        corpus_df, corpus_df.filter("id % 10 = 0"), 4, shard_postings=200
    )
    assert sorted(to_sorted_tuples(result_df)) == brute_force_matches(
        rows, rows[::10], 4
    )


def test_search_excludes_invalid_vectors(spark):
    vectors = [
        [1.0, -0.001],
        None,
        [math.nan, 1.0],
        [1.0, None],
        [0.5],
        [],
        [-math.inf, 0.0],
    ]
    terms_df = embeddings_to_terms(
        spark.createDataFrame(
            [(n, v, None, "") for n, v in enumerate(vectors)], EMBEDDINGS_SCHEMA
        ),
        256,
    )
    assert sorted(
        to_sorted_tuples(search_top_k(terms_df, terms_df.filter("id < 4"), 5))
    ) == [(0, 1, 4, 256 * 128), (0, 2, 5, 0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert find_embedding_duplicates(empty_df).isEmpty()
    assert search_top_k(
        embeddings_to_terms(empty_df, 256), embeddings_to_terms(empty_df, 256), 5
    ).isEmpty()


@pytest.mark.parametrize("query", [near_duplicate_embeddings, nearest_embeddings])
def test_queries_match_reference_sql(spark, query):
    folder = data_folder("sf0.01")
    assert_frames_equal(query(spark, folder), run_sql(folder, statement_of(query)))
