"""Near-duplicate embedding detection using binary quantization and an inverted file (IVF) index.

Each label's vectors are assigned to cells around sampled centroids, and each vector probes every cell
that could contain a match. Inner products are estimated from the stored codes and computed exactly only for
pairs whose confidence interval reaches the threshold. Cells are split into tiles of bounded size, and
each tile emits a match count and one edge per vector instead of all matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ludomart.llm.arrays import flatten_bytes, flatten_lists, to_list_array
from ludomart.llm.codes import MIN_BITS, BinaryCodes, quantize, rotate
from ludomart.llm.columns import (
    map_column_in_batches,
    deduplicate_by_key,
    is_finite_vector,
)
from ludomart.llm.runtime import workspace
from ludomart.operators.graphs import connected_components
from ludomart.operators.joins import lookup_join
from ludomart.scratch import materialize

# Upper bound on float32 rounding error in the unit-vector inner products that determine which cells are probed.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IvfIndexConfig:
    """IVF index settings. Each label gets one cell per ``cell_rows`` distinct vectors.

    The centroids are a sample of at most ``most_cells`` vectors, but every vector is indexed, so the cells
    affect only performance. A pair can be missed only if its estimation error exceeds ``confidence``
    standard deviations.
    """

    cell_rows: int = 2048
    most_cells: int = 16_384
    tile_rows: int = 2048
    confidence: float = 5.5
    seed: int = 0


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: IvfIndexConfig = IvfIndexConfig(),
) -> DataFrame:
    """Match vectors with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors it matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own).

    A vector is invalid and has no matches if it or its label is null, if it is zero or empty, or if any element
    is null or non-finite. Vectors of different dimensions never match. Rows with a null id are dropped, and
    the maximum valid row is used when an id is duplicated.
    """
    vector = F.col("embedding")
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    input_df = embeddings.select(vec_id, "label", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid_df = input_df.filter(
        F.col("label").isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    with workspace(embeddings.sparkSession) as persist_result:
        deduplicated_df = deduplicate_by_key(valid_df, "vec_id")
        distinct_vectors = materialize(
            deduplicated_df.groupBy("label", "embedding").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        tile_matches = materialize(
            _compare_tiles(
                materialize(_build_ivf_index(distinct_vectors, threshold, index)),
                threshold,
                index,
            )
        )
        match_counts = tile_matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(tile_matches.select("node", "root"))
        node_results = distinct_vectors.join(match_counts, "node", "left").join(
            components, "node", "left"
        )
        valid_results = persist_result(
            lookup_join(deduplicated_df, node_results, "label", "embedding").select(
                "vec_id",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("component_id"),
            )
        )
    component_id = F.coalesce("component_id", "vec_id")
    all_results = (
        input_df.select("vec_id")
        .distinct()
        .join(valid_results, "vec_id", "left")
        .fillna({"n_links": 0})
    )
    return all_results.withColumns(
        {"component_id": component_id, "kept": component_id == F.col("vec_id")}
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two so that squaring cannot overflow."""
    matrix = flatten_lists(vectors)[0].astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _encode_vectors(
    vectors: pa.Array, seed: int
) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Return the leading rotated coordinates, binary codes and correction factors for vectors of any dimensions."""
    dims = np.diff(flatten_lists(vectors)[1])
    sketches = np.empty((len(dims), MIN_BITS), np.float32)
    factors = np.empty(len(dims), np.float32)
    bits = np.empty(len(dims), object)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        rotated = rotate(_to_scaled_matrix(vectors.take(rows)), seed)
        codes = quantize(rotated)
        sketches[rows], factors[rows] = rotated[:, :MIN_BITS], codes.factors
        bits[rows] = np.fromiter(map(bytes, codes.bits), object)
    return sketches, bits.tolist(), factors


def _build_ivf_index(
    distinct_vectors: DataFrame, threshold: float, index: IvfIndexConfig
) -> DataFrame:
    """Add each vector's ``bits``, ``factor``, assigned cell (``home``) and bitmask of cells to probe (``reach``)."""

    def compute_sketches(vectors: pa.Array) -> list[pa.Array]:
        sketches = _encode_vectors(vectors, index.seed)[0]
        normalized = sketches / np.linalg.norm(sketches, axis=1, keepdims=True)
        return [
            to_list_array(normalized.ravel(), np.arange(len(vectors) + 1) * MIN_BITS)
        ]

    def index_batch(batch: pa.StructArray) -> list:
        vectors, cell_counts = batch.flatten()
        sketches, bits, factors = _encode_vectors(vectors, index.seed)
        assignments = (
            _assign_cells(sketch, centroids.value[:count], threshold)
            for sketch, count in zip(sketches, cell_counts.tolist())
        )
        home_cells, probe_masks = zip(*assignments)
        return [
            pa.array(bits, pa.binary()),
            factors,
            pa.array(home_cells, pa.int32()),
            pa.array(probe_masks, pa.list_(pa.int8())),
        ]

    sampled_ids = (
        distinct_vectors.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(index.most_cells)
    )
    sample_df = distinct_vectors.join(F.broadcast(sampled_ids), "node").withColumn(
        "draw", F.xxhash64("node")
    )
    sample_sketches = (
        map_column_in_batches(
            sample_df,
            ["draw"],
            F.col("embedding"),
            compute_sketches,
            "sketch array<float>",
        )
        .toArrow()
        .sort_by("draw")
    )
    centroids = distinct_vectors.sparkSession.sparkContext.broadcast(
        flatten_lists(sample_sketches["sketch"])[0].reshape(-1, MIN_BITS)
    )
    cells_per_label = distinct_vectors.groupBy("label").agg(
        F.ceil(F.count("*") / index.cell_rows).alias("cell_count")
    )
    with_cell_counts = lookup_join(distinct_vectors, cells_per_label, "label")
    output_ddl = "bits binary, factor float, home int, reach array<byte>"
    return map_column_in_batches(
        with_cell_counts,
        distinct_vectors.columns,
        F.struct("embedding", "cell_count"),
        index_batch,
        output_ddl,
    )


def _assign_cells(
    sketch: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[int, np.ndarray]:
    """Return the cell of the nearest centroid and a bitmask of all cells that could contain a match.

    Any other cell lies entirely beyond the hyperplane midway between its centroid and the nearest one. It can
    be pruned if the unit vector's distance to that hyperplane exceeds the sine of the maximum matching angle.
    """
    similarities = centroids @ sketch
    home_cell = int(similarities.argmax())
    centroid_distances = np.sqrt(
        2 - 2 * (centroids @ centroids[home_cell]) + _ROUNDING_TOLERANCE
    )
    max_sine = max(1 - max(threshold, 0) ** 2, 0) ** 0.5
    should_probe = (
        similarities[home_cell] - similarities
        <= max_sine * centroid_distances + _ROUNDING_TOLERANCE
    )
    return home_cell, np.packbits(should_probe, bitorder="little").view(np.int8)


def _compare_tiles(
    indexed_df: DataFrame, threshold: float, index: IvfIndexConfig
) -> DataFrame:
    """Return, per tile and matched ``node``, its match count (``links``) and smallest connected node (``root``)."""
    cell_keys = ["label", "size", "cell"]
    # Matching vectors have each other's cell in their probe masks, so only the one in the lower cell needs to probe.
    candidate_cells = F.sequence("home", F.size("reach") * 8 - 1)
    probe_cells = F.filter(
        candidate_cells,
        lambda cell: F.getbit(F.get("reach", F.shiftright(cell, 3)), cell % 8) == 1,
    )
    probes_df = indexed_df.select(
        "*", F.size("embedding").alias("size"), F.explode(probe_cells).alias("cell")
    ).drop("reach")
    tile_counts = probes_df.groupBy(*cell_keys).agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / index.tile_rows).alias(
            "columns"
        ),
        F.ceil(F.count("*") / index.tile_rows).alias("rows"),
    )
    with_tile_counts = lookup_join(
        probes_df, tile_counts.filter("columns > 0"), *cell_keys, how="inner"
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        """Hash-partition along one axis and replicate along the other, re-aliasing columns to disambiguate the sides."""
        partitioned_df = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), F.col(hash_axis))
        )
        replicated_df = partitioned_df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            *cell_keys, "rows", "columns"
        )

    def compare_tile(queries: pa.Table, stored: pa.Table) -> pa.Table:
        return _summarize_links(
            queries, stored, _match_vectors(queries, stored, threshold, index)
        )

    cogrouped = group_by_tile(with_tile_counts, "rows", "columns").cogroup(
        group_by_tile(with_tile_counts.filter("cell = home"), "columns", "rows")
    )
    return cogrouped.applyInArrow(compare_tile, "node long, links long, root long")


def _match_vectors(
    queries: pa.Table, stored: pa.Table, threshold: float, index: IvfIndexConfig
) -> np.ndarray:
    """Return the query-by-stored match matrix. Same-cell pairs count once, with the smaller node id as the query."""
    is_match = np.zeros((len(queries), len(stored)), bool)
    if not is_match.size:
        return is_match
    query_vectors = _to_scaled_matrix(queries["embedding"])
    stored_vectors = _to_scaled_matrix(stored["embedding"])
    rotated_queries = rotate(query_vectors, index.seed)
    codes = BinaryCodes(
        flatten_bytes(stored["bits"])[0].reshape(len(stored), -1),
        stored["factor"].to_numpy(),
    )
    min_estimates = threshold - codes.margins(
        threshold, rotated_queries.shape[1], index.confidence
    )
    query_norms = np.linalg.norm(query_vectors, axis=1)
    stored_norms = np.linalg.norm(stored_vectors, axis=1)
    is_cross_cell = queries["home"].to_numpy() != queries["cell"].to_numpy()
    should_compare = is_cross_cell[:, None] | (
        queries["node"].to_numpy()[:, None] < stored["node"].to_numpy()
    )
    is_candidate = (codes.estimates(rotated_queries) >= min_estimates) & should_compare
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        columns = np.flatnonzero(is_candidate[row])
        is_match[row, columns] = (
            stored_vectors[columns]
            @ query_vectors[row]
            / (query_norms[row] * stored_norms[columns])
            >= threshold
        )
    return is_match


def _summarize_links(
    queries: pa.Table, stored: pa.Table, is_match: np.ndarray
) -> pa.Table:
    src, dst = np.nonzero(is_match)
    nodes, copy_counts = (
        np.concatenate((queries[name].to_numpy(), stored[name].to_numpy()))
        for name in ("node", "copies")
    )
    dst += len(queries)
    match_counts = np.bincount(src, copy_counts[dst], len(nodes)) + np.bincount(
        dst, copy_counts[src], len(nodes)
    )
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, parents, nodes)
    return pa.table(
        {
            "node": nodes,
            "links": match_counts.astype(np.int64),
            "root": min_node_ids[parents],
        }
    ).filter(match_counts > 0)
