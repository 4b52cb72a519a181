"""Item co-occurrence: find the items that share the most owners with each item. Exact regardless of skew.

Pair counting is quadratic in the size of an owner's collection, so it is always done in tiles of
bounded size, with counts partially aggregated before the shuffle. The largest collections skip pair
generation entirely and are encoded in a bitmask on each item. Intersecting two masks gives the number
of these owners that the items share, and the top items related only through them are found per mask.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.operators.joins import lookup_join
from ludomart.operators.ranks import top_n_per_group
from ludomart.scratch import materialize
from ludomart.session import get_shuffle_partitions

# Minimum number of shared owners for two items to be related.
MIN_SHARED = 2
# Number of items on one side of a tile.
TILE = 128
# Maximum number of owners encoded in the bitmask, so that there are at most 2**8 masks.
MASK_BITS = 8


@dataclass(frozen=True)
class Ranking:
    """Sort order for related items, best first, over ``shared``, ``owners``, ``other_owners`` and ``other``.

    For items with equal ``shared``, ``order`` must agree with ``tie_break``, which uses only
    ``other_owners`` and ``other``.
    """

    order: Callable[[], list[Column]]
    tie_break: Callable[[], list[Column]]


BY_SHARED_COUNT = Ranking(
    lambda: [F.desc("shared"), F.asc("other")], lambda: [F.asc("other")]
)
BY_JACCARD = Ranking(
    lambda: [
        (
            F.col("shared")
            / (F.col("owners") + F.col("other_owners") - F.col("shared"))
        ).desc(),
        F.asc("other"),
    ],
    lambda: [F.asc("other_owners"), F.asc("other")],
)


def top_related_items(
    ownership: DataFrame, ranking: Ranking, n: int, tile: int = TILE
) -> DataFrame:
    """Return the top ``n`` related items for each item, given (``owner``, ``item``) rows.

    Output columns: ``item``, ``position``, ``other``, ``shared``, ``owners`` and ``other_owners``.
    """
    owner_items = materialize(ownership.select("owner", "item").distinct())
    large_owners = materialize(
        owner_items.groupBy("owner").count().filter(F.col("count") > tile)
    )
    mask_owners = [
        row.owner
        for row in large_owners.orderBy(F.desc("count"), "owner")
        .limit(MASK_BITS)
        .collect()
    ]
    owner_bit = F.coalesce(
        *(
            F.when(F.col("owner") == owner, 1 << index)
            for index, owner in enumerate(mask_owners)
        ),
        F.lit(0)
    )
    # Count pairs by a numeric surrogate key, which is several times faster than using the item ID.
    items = materialize(
        owner_items.groupBy("item")
        .agg(F.count("*").alias("owners"), F.bit_or(owner_bit).alias("mask"))
        .filter(F.col("owners") >= MIN_SHARED)
        .withColumn("number", F.monotonically_increasing_id())
    )
    other_items = items.toDF("other", "other_owners", "other_mask", "other_number")
    pairs = _generate_tiled_pairs(
        lookup_join(owner_items.filter(owner_bit == 0), items, "item", how="inner"),
        large_owners,
        tile,
    )
    if len(mask_owners) >= MIN_SHARED:
        pairs = pairs.unionByName(
            _mask_candidates(items, other_items, ranking, n, len(mask_owners))
        )
    pair_cols = "number", "other_number"
    pair_counts = (
        pairs.filter(F.col("number") != F.col("other_number"))
        .groupBy(F.least(*pair_cols).alias("low"), F.greatest(*pair_cols).alias("high"))
        .agg(F.sum("shared").alias("shared"))
        .select(
            F.stack(F.lit(2), "low", "high", "high", "low").alias(*pair_cols), "shared"
        )
    )
    scored_pairs = (
        lookup_join(
            lookup_join(pair_counts, items, "number"), other_items, "other_number"
        )
        .withColumn("shared", F.col("shared") + _count_shared_bits())
        .filter(F.col("shared") >= MIN_SHARED)
    )
    return top_n_per_group(scored_pairs, ["item"], ranking.order(), n).select(
        "item", "position", "other", "shared", "owners", "other_owners"
    )


def _count_shared_bits() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))


def _generate_tiled_pairs(
    owner_items: DataFrame, large_owners: DataFrame, tile: int
) -> DataFrame:
    """Emit each pair of item surrogate keys once per shared owner, with ``shared`` set to 1.

    Only the collections of ``large_owners`` need multiple tiles.
    """
    chunks = (
        lookup_join(owner_items, large_owners, "owner")
        .withColumn("parts", F.greatest(F.ceil(zero_if_null("count") / tile), F.lit(1)))
        .groupBy(
            "owner", "parts", F.pmod(F.xxhash64("number"), F.col("parts")).alias("part")
        )
        .agg(F.collect_list("number").alias("numbers"))
    )
    later_items = F.slice("numbers", F.col("place") + 2, F.size("numbers")).alias(
        "others"
    )
    within_chunk = chunks.select(
        F.posexplode("numbers").alias("place", "number"), "numbers"
    ).select("number", later_items)
    split_chunks = chunks.filter(F.col("parts") > 1)
    earlier_parts = F.sequence(F.lit(0), F.col("part") - 1)
    tiles = (
        split_chunks.filter(F.col("part") > 0)
        .select("owner", "numbers", F.explode(earlier_parts).alias("part"))
        .join(
            split_chunks.select("owner", "part", F.col("numbers").alias("others")),
            ["owner", "part"],
        )
    )
    # Tiles are small but expensive to process, so Spark must not coalesce their partitions by size.
    repartitioned = tiles.select("numbers", "others").repartition(
        get_shuffle_partitions(owner_items.sparkSession), "numbers", "others"
    )
    pairs = within_chunk.union(
        repartitioned.select(F.explode("numbers").alias("number"), "others")
    )
    return pairs.select(
        "number", F.explode("others").alias("other_number"), F.lit(1).alias("shared")
    )


def _mask_candidates(
    items: DataFrame, other_items: DataFrame, ranking: Ranking, n: int, num_bits: int
) -> DataFrame:
    """Return the pairs that could reach the top ``n`` through bitmask owners alone, with ``shared`` set to 0.

    Among items sharing a given number of bits with a mask, only the first ``n`` by tie-break can
    qualify. One extra is kept in case the item itself is among them.
    """
    candidates = (
        top_n_per_group(other_items, ["other_mask"], ranking.tie_break(), n + 1)
        .withColumn("mask", F.explode(F.sequence(F.lit(1), F.lit((1 << num_bits) - 1))))
        .withColumn("bits_shared", _count_shared_bits())
        .filter(F.col("bits_shared") >= MIN_SHARED)
    )
    top_candidates = top_n_per_group(
        candidates, ["mask", "bits_shared"], ranking.tie_break(), n + 1
    ).select("mask", "other_number")
    return lookup_join(items, top_candidates, "mask", how="inner").select(
        "number", "other_number", F.lit(0).alias("shared")
    )
