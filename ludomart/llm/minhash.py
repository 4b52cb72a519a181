"""Near-duplicate document clustering with weighted MinHash and locality-sensitive hashing (LSH).

Documents whose signatures match in any band are candidates, and candidates are connected by an edge if
their exact weighted Jaccard similarity meets the threshold. The clusters are the same as if every
candidate pair were verified, but the pairs are never materialized. The first pass compares each document
with one representative (pivot) from its buckets, which resolves groups of similar documents of any size
in linear time. The second pass compares all candidates still in different clusters, in bounded-size tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    expand_ranges,
)
from ludomart.llm.census import BLOCK_BYTES, deduplicate_texts
from ludomart.llm.columns import sanitize_utf8
from ludomart.llm.runtime import workspace
from ludomart.llm.shingles import MinHashConfig, compute_signatures
from ludomart.operators.graphs import connected_components
from ludomart.operators.joins import lookup_join
from ludomart.scratch import materialize

# Approximate total document weight per tile. Each document counts as at least 1/512 of this value.
MAX_TILE_WEIGHT = 2**19


def find_duplicate_clusters(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    tile_weight: int = MAX_TILE_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per ``doc_id``.

    ``class_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts without words match
    nothing. Rows with a null ``doc_id`` are dropped. Duplicate rows count once, and an id with several texts
    gets the edges of all of them. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as persist_result:
        signatures = materialize(
            compute_signatures(deduplicate_texts(texts), resemblance, block_bytes)
        )
        load = (
            F.greatest(F.col("total") / tile_weight, F.lit(1 / 512))
            .cast("decimal(18, 6)")
            .alias("load")
        )
        members = materialize(
            _with_pivots(
                signatures.select(
                    "doc_id", "rarity", load, F.explode("bands").alias("band")
                )
            )
        )
        initial_clusters = connected_components(
            _verify_candidates(
                _build_pivot_comparisons(members), signatures, resemblance
            )
        )
        cross_edges = _verify_candidates(
            _build_cross_cluster_comparisons(
                _with_cluster_id(members, initial_clusters)
            ),
            signatures,
            resemblance,
        )
        components = persist_result(
            connected_components(initial_clusters.union(cross_edges))
        )
    clusters = _with_cluster_id(texts.select("doc_id").distinct(), components)
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _with_cluster_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Drop single-document buckets and add each bucket's ``pivot``, the member with the most common shingles."""
    buckets = members.groupBy("band").agg(
        F.min(F.struct("rarity", "doc_id")).doc_id.alias("pivot"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    return lookup_join(
        members.drop("rarity"),
        buckets.filter("shared").drop("shared"),
        "band",
        how="inner",
    )


def _assign_tiles(df: DataFrame, group_col: str) -> DataFrame:
    """Hash-partition each group's documents into as many tiles as their total ``load`` requires."""
    tile_counts = df.groupBy(group_col).agg(
        F.ceil(F.sum("load")).cast("long").alias("tiles")
    )
    return lookup_join(df, tile_counts, group_col).withColumn(
        "tile", F.xxhash64(group_col, F.pmod(F.xxhash64("doc_id"), "tiles"))
    )


def _build_pivot_comparisons(members: DataFrame) -> DataFrame:
    """Build jobs that compare each document against the pivot it shares the most buckets with."""
    best_pivots = (
        members.filter("doc_id != pivot")
        .groupBy("doc_id")
        .agg(
            F.mode("pivot", deterministic=True).alias("pivot"),
            F.max("load").alias("load"),
        )
    )
    sides = F.stack(
        F.lit(2), F.col("pivot"), F.lit(True), F.col("doc_id"), F.lit(False)
    ).alias("doc_id", "asks")
    jobs = (
        _assign_tiles(best_pivots, "pivot")
        .select(F.col("tile").alias("job"), sides)
        .distinct()
    )
    return jobs.withColumns({"answers": ~F.col("asks"), "class_id": F.col("doc_id")})


def _build_cross_cluster_comparisons(members: DataFrame) -> DataFrame:
    """Build a comparison job for each pair of tiles that share a bucket.

    A bucket does not pair two tiles if all their documents in it belong to its pivot's cluster. Large
    clusters get dedicated tiles, and other documents are tiled with those they co-occur with most.
    """
    pivot_cluster = F.max(
        F.when(F.col("doc_id") == F.col("pivot"), F.col("class_id"))
    ).alias("of_pivot")
    buckets = members.groupBy("band").agg(
        pivot_cluster, (F.min("class_id") < F.max("class_id")).alias("open")
    )
    unresolved = materialize(
        lookup_join(members, buckets.filter("open"), "band", how="inner")
    )
    documents = unresolved.groupBy("doc_id", "class_id").agg(
        F.min("of_pivot").alias("hub"), F.max("load").alias("load")
    )
    size_flags = documents.groupBy("class_id").agg((F.sum("load") > 1).alias("large"))
    group_key = F.xxhash64(
        "large", F.when(F.col("large"), F.col("class_id")).otherwise(F.col("hub"))
    )
    grouped = lookup_join(documents, size_flags, "class_id").withColumn(
        "group", group_key
    )
    tiled = materialize(
        _assign_tiles(grouped, "group").select("doc_id", "class_id", "tile")
    )
    bucket_tiles = (
        unresolved.join(tiled.drop("class_id"), "doc_id")
        .groupBy("band", "tile")
        .agg(F.max(F.col("class_id") != F.col("of_pivot")).alias("strays"))
    )
    unmatched_tiles = bucket_tiles.filter("strays").select(
        "band", F.col("tile").alias("other")
    )
    cooccurrences = lookup_join(bucket_tiles, unmatched_tiles, "band", how="inner")
    tile_pairs = cooccurrences.select(
        F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two")
    ).distinct()
    tile = F.col("tile")
    return (
        tile_pairs.withColumn(
            "tile", F.explode(F.array_distinct(F.array("one", "two")))
        )
        .join(tiled, "tile")
        .select(
            F.xxhash64("one", "two").alias("job"),
            "doc_id",
            (tile == F.col("one")).alias("asks"),
            (tile == F.col("two")).alias("answers"),
            "class_id",
        )
    )


def _verify_candidates(
    jobs: DataFrame, signatures: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Compare each job's queries (``asks``) with its targets (``answers``) and return edges between clusters."""

    def verify_job(job: pa.Table) -> pa.Table:
        return _find_spanning_edges(job, resemblance)

    return (
        jobs.join(signatures, "doc_id")
        .groupBy("job")
        .applyInArrow(verify_job, "node long, root long")
    )


def _find_spanning_edges(job: pa.Table, resemblance: MinHashConfig) -> pa.Table:
    """Return a spanning forest. Already connected candidates are skipped, so there are fewer edges than documents."""
    cluster_ids, is_query, is_target = (
        job[name].to_numpy().copy() for name in ("class_id", "asks", "answers")
    )
    totals = job["total"].to_numpy()
    bands = flatten_lists(job["bands"])[0].reshape(len(job), -1)
    shingle_bytes, offsets = flatten_bytes(job["shingles"])
    starts = offsets[:-1] // 8
    sizes = np.diff(offsets) // 8
    weights = flatten_bytes(job["weights"])[0].view(float)
    unique_shingles, shingle_ids = np.unique(
        shingle_bytes.view(np.uint64), return_inverse=True
    )
    query_weights = np.zeros(len(unique_shingles))
    edges = []
    for row in np.flatnonzero(is_query):
        is_target[row] = False
        candidates = np.flatnonzero(is_target & (cluster_ids != cluster_ids[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        query_slice = slice(starts[row], starts[row] + sizes[row])
        candidate_idx = expand_ranges(starts[candidates], sizes[candidates])
        query_weights[shingle_ids[query_slice]] = weights[query_slice]
        intersection = np.add.reduceat(
            np.minimum(
                query_weights[shingle_ids[candidate_idx]], weights[candidate_idx]
            ),
            lengths_to_offsets(sizes[candidates])[:-1],
        )
        query_weights[shingle_ids[query_slice]] = 0
        matched_clusters = np.unique(
            cluster_ids[
                candidates[
                    resemblance.holds(
                        intersection, totals[row] + totals[candidates] - intersection
                    )
                ]
            ]
        )
        edges += [(cluster_id, cluster_ids[row]) for cluster_id in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )
