"""Compare operators with brute-force references, using thresholds low enough to exercise large-group code paths."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludomart import open_shop
from ludomart.functions.times import HOUR, MINUTE
from ludomart.operators import joins, skew
from ludomart.operators.asof import (
    Aggregation,
    with_earlier,
    with_following,
    with_later,
)
from ludomart.operators.graphs import (
    nearest_neighbor_trees,
    page_rank,
    connected_components,
)
from ludomart.operators.overlap import BY_SHARED_COUNT, BY_JACCARD, top_related_items
from ludomart.operators.ranks import with_quantile_scores
from ludomart.operators.timelines import consecutive_pairs
from ludomart.reports.games import game_flow_rank
from ludomart.schemas import SESSIONS
from ludomart.scratch import materialize
from tests.support import data_folder, get_executed_plan, to_sorted_tuples


def generate_skewed_events(seed: int, count: int) -> list[tuple]:
    """Generate (id, key, microseconds, value) rows around the epoch, with about half on one hot key."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + list("abcdefgh")
    return [
        (
            event_id,
            rng.choice(keys),
            rng.randrange(-20, 20) * 20 * MINUTE,
            rng.randrange(9),
        )
        for event_id in range(count)
    ]


def make_events_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "id int, key string, at long, value int")
    return df.withColumn("at", F.timestamp_micros("at"))


@pytest.mark.parametrize("limit", [0, 2**20])
def test_anti_join_removes_keys_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = spark.range(0, 900, numPartitions=40).select((F.col("id") % 3).alias("id"))
    remaining_df = joins.anti_join_keys(df, materialize(spark.range(1, 2)))
    assert to_sorted_tuples(remaining_df.groupBy("id").count()) == [(0, 300), (2, 300)]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join_despite_bitmap_collisions(
    spark, monkeypatch, as_if_large, how
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    df = spark.range(600).selectExpr("string(nullif(id % 300, 7)) AS key", "id")
    lookup_df = spark.range(0, 400, 7).selectExpr(
        "string(nullif(id % 350, 7)) AS key", "id AS value"
    )
    assert to_sorted_tuples(
        joins.sparse_lookup_join(df, lookup_df, "key", how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_sparse_lookup_filters_rows_before_shuffle(spark, as_if_large):
    plan = get_executed_plan(
        joins.sparse_lookup_join(spark.range(600), spark.range(5), "id", "left_semi")
    )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )


def test_only_frequent_keys_are_hot(spark, few_rows_are_hot):
    df = make_events_df(spark, generate_skewed_events(1, 300))
    assert to_sorted_tuples(
        df.filter(skew.detect_hot_keys(df, ["key"])).select("key").distinct()
    ) == [("hot",)]


@pytest.mark.parametrize(
    ("operator", "arguments", "matches"),
    [
        (with_earlier, (), lambda offset: offset <= 0),
        (with_later, (), lambda offset: offset >= 0),
        (with_following, (HOUR,), lambda offset: 0 <= offset <= HOUR),
    ],
)
def test_asof_aggregations_match_brute_force(
    spark, few_rows_are_hot, operator, arguments, matches
):
    rows = generate_skewed_events(1, 100)
    events = generate_skewed_events(2, 200)
    value = F.col("value")
    aggs = {
        "total": Aggregation(F.sum, value),
        "least": Aggregation(F.min, value),
        "most": Aggregation(F.max, value),
    }
    result_df = operator(
        make_events_df(spark, rows),
        make_events_df(spark, events),
        ["key"],
        *arguments,
        **aggs,
    )

    expected = []
    for row_id, key, timestamp, _ in rows:
        values = [
            event[3]
            for event in events
            if event[1] == key and matches(event[2] - timestamp)
        ]
        expected.append(
            (row_id, sum(values), min(values), max(values))
            if values
            else (row_id, None, None, None)
        )
    assert sorted(to_sorted_tuples(result_df.select("id", *aggs))) == expected


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [(with_earlier, ()), (with_later, ()), (with_following, (HOUR,))],
)
def test_asof_event_predicate_matches_separate_events_table(
    spark, few_rows_are_hot, operator, arguments
):
    edge_cases = [
        (900, None, 0, 1),
        (901, "a", None, 2),
        (902, "hot", None, 3),
        (903, "a", 0, None),
        (903, "a", 0, None),
    ]
    rows = generate_skewed_events(1, 100) + edge_cases
    events = [
        (None, *event[1:]) for event in generate_skewed_events(2, 200) + edge_cases
    ]
    aggs = {
        "total": Aggregation(F.sum, F.col("value")),
        "first": Aggregation(F.min, F.col("at")),
    }

    separate_df = operator(
        make_events_df(spark, rows),
        make_events_df(spark, events),
        ["key"],
        *arguments,
        **aggs,
    )
    combined_df = operator(
        make_events_df(spark, rows + events),
        F.isnull("id"),
        ["key"],
        *arguments,
        **aggs,
    )
    assert Counter(to_sorted_tuples(combined_df)) == Counter(
        to_sorted_tuples(separate_df)
    )


def test_consecutive_pairs_span_time_buckets_of_hot_key(spark, few_rows_are_hot):
    events = generate_skewed_events(3, 300)
    values = defaultdict(lambda: [None])
    for _, key, _, value in sorted(events, key=lambda event: (event[2], event[0])):
        values[key].append(value)
    pairs_df = consecutive_pairs(
        make_events_df(spark, events), "key", "at", "id", "value"
    )
    assert Counter(to_sorted_tuples(pairs_df)) == Counter(
        pair for sequence in values.values() for pair in pairwise(sequence)
    )


def test_quantile_scores_count_strictly_smaller_values(spark):
    rng = random.Random(4)
    group_sizes = {"one": 1, "two": 2, "five": 5, "many": 203}
    rows = [
        (group, rng.choice([7, rng.randrange(-90, 90)]))
        for group in Counter(group_sizes).elements()
    ]
    df = spark.createDataFrame(rows, ["group", "x"])
    scored_df = with_quantile_scores(df, "group", {"score": (F.col("x"), 16)}, levels=5)

    def expected_score(group: str, x: int) -> int:
        return (
            1
            + 5
            * sum(row_group == group and y < x for row_group, y in rows)
            // group_sizes[group]
        )

    assert sorted(to_sorted_tuples(scored_df)) == sorted(
        (*row, expected_score(*row)) for row in rows
    )


@pytest.mark.parametrize("collectors", [1, 4, 11])
@pytest.mark.parametrize(
    ("ranking", "likeness"),
    [
        (BY_SHARED_COUNT, lambda a, b: len(a & b)),
        (BY_JACCARD, lambda a, b: Fraction(len(a & b), len(a | b))),
    ],
    ids=["shared", "similar"],
)
def test_top_related_items_are_exact_when_owners_have_many_items(
    spark, ranking, likeness, collectors
):
    rng = random.Random(collectors)
    sizes = [rng.randrange(25, 50) for _ in range(collectors)] + [
        rng.randrange(1, 6) for _ in range(60)
    ]
    rows = [
        (f"o{owner}", f"i{item}")
        for owner, size in enumerate(sizes)
        for item in rng.sample(range(70), size)
    ]
    related_df = top_related_items(
        spark.createDataFrame(rows * 2, ["owner", "item"]), ranking, 3, tile=6
    )

    owners_by_item, expected = defaultdict(set), []
    for owner, item in rows:
        owners_by_item[item].add(owner)
    for item, owners in owners_by_item.items():
        candidates = [
            other
            for other in owners_by_item
            if other != item and len(owners & owners_by_item[other]) >= 2
        ]
        top_k = sorted(
            candidates,
            key=lambda other: (-likeness(owners, owners_by_item[other]), other),
        )[:3]
        expected += [
            (item, rank, other, len(owners & owners_by_item[other]))
            for rank, other in enumerate(top_k, 1)
        ]
    assert sorted(
        to_sorted_tuples(related_df.select("item", "position", "other", "shared"))
    ) == sorted(expected)


def reference_page_rank(nodes: list, weights: dict[tuple, int]) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_page_rank_with_hot_node_and_dangling_nodes(spark):
    rng, nodes = random.Random(5), list(range(30))
    weights = Counter(
        (rng.randrange(24), rng.choice([0, rng.randrange(28)])) for _ in range(400)
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )
    scores_df = page_rank(
        spark.range(len(nodes)).toDF("node"), edges_df, tolerance=1e-6
    )
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(
        reference_page_rank(nodes, weights), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_game_flow_rank_uses_per_player_session_transitions(
    spark, awkward_export, tables
):
    shop = open_shop(
        spark, data_folder("sf0.01") if tables == "sample" else awkward_export
    )
    sessions = sorted(
        to_sorted_tuples(
            shop.live(SESSIONS).select("user_id", "started_at", "id", "game_id")
        )
    )
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(sessions) if a[0] == b[0] and a[3] != b[3]
    )
    scores = reference_page_rank(
        sorted({session[3] for session in sessions}), transitions
    )
    outgoing, incoming = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (0, 1)
    )

    assert to_sorted_tuples(game_flow_rank(spark, shop)) == [
        (game, incoming[game], outgoing[game], pytest.approx(score, abs=1e-9))
        for game, score in scores.items()
    ]


def test_long_nearest_neighbor_path_has_single_root(spark):
    path = [(node, node + 1) for node in range(20)] + [(20, 19)]
    edges_df = spark.createDataFrame(
        [*path, (30, None), (41, 40), (40, 41)], "node int, nearest int"
    )
    roots = dict(
        to_sorted_tuples(nearest_neighbor_trees(edges_df).select("node", "root"))
    )
    assert roots == dict.fromkeys(range(21), 19) | {30: 30, 40: 40, 41: 40}


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
        (900, 900),
        (201, 500),
    ]
    roots = to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert sorted(roots) == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 500)
    ]
