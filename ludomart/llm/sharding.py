"""Hilbert curve sharding, which gives each shard narrow metadata ranges to enable data skipping."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.columns import map_column_in_batches, columns_except
from ludomart.llm.ordering import with_prefix_sum
from ludomart.llm.runtime import workspace
from ludomart.scratch import materialize


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 10
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``, the row's consecutive index within its shard.

    Each of the ``dimensions`` is split at its exact quantiles into ``2 ** bits`` buckets, with nulls in
    the first. Rows are sorted by Hilbert index, then by ``doc_id``, and split into contiguous shards
    whose row counts differ by at most one, so a skewed value can span several shards. Every row gets
    a slot; the order of rows with the same Hilbert index and ``doc_id`` is nondeterministic.
    """
    if not 0 < bits * len(dimensions) < 64 or bits > 16 or num_shards < 1:
        raise ValueError(
            "sharding needs a shard, at most 16 bits per dimension, and from 1 to 63 bits in all"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    input_struct = F.struct(*columns_except(docs, "curve_index", "shard", "slot"))
    with workspace(docs.sparkSession) as persist_result:
        points_df = materialize(
            docs.select(input_struct, "doc_id", *dimensions).toDF(
                "given", "doc_id", *axes
            )
        )
        axis_boundaries = _compute_quantile_boundaries(points_df.select(axes), 2**bits)

        def compute_curve_index(values: pa.StructArray) -> list[np.ndarray]:
            return [
                hilbert_index(
                    [
                        _bucketize(axis, boundaries)
                        for axis, boundaries in zip(values.flatten(), axis_boundaries)
                    ],
                    bits,
                )
            ]

        indexed_df = map_column_in_batches(
            points_df,
            ["given", "doc_id"],
            F.struct(*axes),
            compute_curve_index,
            "curve_index long",
        )
        ranked_df, total = with_prefix_sum(
            indexed_df, ["curve_index", "doc_id"], F.lit(1)
        )
        sharded_df = ranked_df.withColumn(
            "shard", F.expr(f"int(before * {num_shards} DIV {max(total, 1)})")
        )
        shard_start = F.expr(f"(shard * {total}L + {num_shards - 1}) DIV {num_shards}")
        return persist_result(
            sharded_df.select(
                "given.*",
                "curve_index",
                "shard",
                (F.col("before") - shard_start).alias("slot"),
            )
        )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted so min/max statistics allow file skipping."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``min``, ``max`` and ``nulls`` per ``shard``, for planning reads."""
    dimension_stats = (
        F.struct(
            F.min(name).alias("min"),
            F.max(name).alias("max"),
            F.count_if(F.isnull(name)).alias("nulls"),
        )
        for name in dimensions
    )
    return (
        sharded_df.groupBy("shard")
        .agg(F.count("*"), *dimension_stats)
        .toDF("shard", "n_rows", *dimensions)
    )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert curve indices from one array of coordinates per axis, using Skilling's transform."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_quantile_boundaries(
    points_df: DataFrame, num_buckets: int
) -> list[pa.Table]:
    """Return each axis's non-empty buckets (``cell``) and their ``lowest`` values. Ties are bucketed by midrank."""
    axes = points_df.columns
    masked_cols = (
        F.when(F.col("axis") == i, F.col(axis)).alias(axis)
        for i, axis in enumerate(axes)
    )
    value_counts_df = (
        points_df.withColumn("axis", F.explode(F.lit(list(range(len(axes))))))
        .groupBy("axis", *masked_cols)
        .count()
    )
    ranked_df, total = with_prefix_sum(value_counts_df, ["axis", *axes], F.col("count"))
    num_rows = max(total // len(axes), 1)
    bucket = F.expr(
        f"(before - axis * {num_rows}L + count DIV 2) * {num_buckets} DIV {num_rows}"
    ).alias("cell")
    lower_bounds = (
        ranked_df.groupBy("axis", bucket)
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .toArrow()
        .sort_by("cell")
    )
    return [
        pa.table(
            {"cell": lower_bounds["cell"], "lowest": lower_bounds[axis]}
        ).drop_null()
        for axis in axes
    ]


def _bucketize(values: pa.Array, boundaries: pa.Table) -> np.ndarray:
    encoded = values.dictionary_encode()
    boundary_indices = (
        np.searchsorted(
            boundaries["lowest"].to_numpy(),
            np.asarray(encoded.dictionary),
            side="right",
        )
        - 1
    )
    return (
        boundaries["cell"]
        .take(boundary_indices)
        .take(encoded.indices)
        .fill_null(0)
        .to_numpy()
    )
