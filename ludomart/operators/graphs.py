"""Iterative graph operators. State is checkpointed to shared storage every iteration or every few iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.operators.joins import lookup_join
from ludomart.scratch import materialize, scratch_scope

CHECKPOINT_INTERVAL = 8
MAX_ITERATIONS = 1000
_TELEPORT_NODE = -1


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from (``source``, ``target``, ``weight``) edges.

    Scores sum to 1, with an L1 error of at most roughly ``tolerance``. ``edges`` is read several times.

    Teleportation is routed through one virtual node, so each power iteration is a single join and a
    single aggregation, with no need to collect a total between iterations.
    """
    contraction = damping**CHECKPOINT_INTERVAL
    with scratch_scope(nodes.sparkSession) as retain:
        indexed_nodes = materialize(
            nodes.select("node", F.monotonically_increasing_id().alias("source"))
        )
        node_count = indexed_nodes.count()
        transitions = materialize(
            _transition_probabilities(indexed_nodes, max(node_count, 1), edges, damping)
        )
        ranks = indexed_nodes.select(
            "source", F.lit(1 / max(node_count, 1)).alias("mass")
        )
        for _ in range(0, MAX_ITERATIONS, CHECKPOINT_INTERVAL):
            previous_ranks = ranks.toDF("source", "before")
            for _ in range(CHECKPOINT_INTERVAL):
                contributions = lookup_join(
                    transitions, ranks, "source", how="inner"
                ).groupBy("target")
                ranks = contributions.agg(F.sum(F.col("mass") * F.col("chance"))).toDF(
                    "source", "mass"
                )
            ranks = materialize(ranks)
            comparison = ranks.join(previous_ranks, "source").filter(
                F.col("source") != _TELEPORT_NODE
            )
            total, delta = comparison.agg(
                F.sum("mass"), F.sum(F.abs(F.col("mass") - F.col("before")))
            ).first()
            if (
                not node_count
                or 2 * delta / total * contraction / (1 - contraction) < tolerance
            ):
                return retain(
                    indexed_nodes.join(ranks, "source").select(
                        "node", (F.col("mass") / total).alias("score")
                    )
                )
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} passes")


def _transition_probabilities(
    indexed_nodes: DataFrame, size: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the probability (``chance``) of each transition from ``source`` to ``target``.

    The teleport node has a self-loop, which keeps the random walk from oscillating.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    sources = indexed_nodes.join(out_weights, "node", "left")
    teleport = F.lit(_TELEPORT_NODE).cast("long")
    out_edges = lookup_join(
        edges.select("source", "target", "weight").toDF("node", "next", "weight"),
        sources,
        "node",
    )
    indexed_edges = lookup_join(out_edges, indexed_nodes.toDF("next", "target"), "next")
    return (
        indexed_edges.select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("chance"),
        )
        .union(
            sources.select(
                "source",
                teleport,
                F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping),
            )
        )
        .union(indexed_nodes.select(teleport, "source", F.lit(0.75 / size)))
        .union(
            indexed_nodes.sparkSession.range(1).select(teleport, teleport, F.lit(0.25))
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to ``root``, the smallest node in its component.

    The roots themselves are omitted. Edges are directed from the larger node to the smaller. In each
    iteration, a node keeps only the edge to its smallest neighbor and reassigns its other edges to that
    neighbor, and every edge skips one hop (pointer jumping). The iteration count is logarithmic in the
    longest path, and the edge count never grows. A component is never collected into a single task.
    """
    node, root, min_neighbor, next_root = map(F.col, ("node", "root", "best", "onward"))
    with scratch_scope(edges.sparkSession) as retain:
        edges = materialize(_canonicalize_edges(edges, *map(F.col, edges.columns)))
        while True:
            min_neighbors = edges.groupBy("node").agg(F.min("root").alias("best"))
            joined = lookup_join(
                lookup_join(edges, min_neighbors, "node"),
                min_neighbors.toDF("root", "onward"),
                "root",
            )
            flagged = joined.withColumn(
                "moved", (root != min_neighbor) | next_root.isNotNull()
            )
            updated_edges = materialize(
                _canonicalize_edges(
                    flagged,
                    F.when(root == min_neighbor, node).otherwise(min_neighbor),
                    F.coalesce(next_root, root),
                    "moved",
                )
            )
            edges = updated_edges.drop("moved")
            if updated_edges.filter("moved").isEmpty():
                return retain(edges)


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, *flags: str
) -> DataFrame:
    """Direct edges from larger to smaller node, drop self-loops and deduplicate, OR-ing ``flags`` across duplicates."""
    grouped = edges.filter(src != dst).groupBy(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return grouped.agg(
        F.count("*"), *(F.max(flag).alias(flag) for flag in flags)
    ).select("node", "root", *flags)


def nearest_neighbor_trees(edges: DataFrame) -> DataFrame:
    """Add the ``root`` that a ``node`` shares with all nodes connected to it through ``nearest``.

    ``nearest`` must be null or the nearest neighbor under a symmetric metric with a consistent tie-break.
    Every chain of neighbors then ends in a mutual nearest-neighbor pair, whose smaller node is the root.
    Pointer jumping doubles the distance covered in each iteration. ``edges`` is read several times.
    """
    node, nearest = F.col("node"), F.col("nearest")
    second_hops = edges.select(node.alias("nearest"), nearest.alias("second"))
    is_root = nearest.isNull() | ((F.col("second") == node) & (node < nearest))
    trees = lookup_join(edges, second_hops, "nearest").select(
        "node", "nearest", F.when(is_root, node).otherwise(nearest).alias("root")
    )
    with scratch_scope(edges.sparkSession) as retain:
        while True:
            next_roots = trees.select(node.alias("root"), F.col("root").alias("onward"))
            joined = materialize(lookup_join(trees, next_roots, "root"))
            trees = joined.select("node", "nearest", F.col("onward").alias("root"))
            if joined.filter(F.col("onward") != F.col("root")).isEmpty():
                return retain(trees)
