"""Catalog reports: per-game performance, and relationships between games based on shared players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import as_total, zero_if_null
from ludomart.operators.graphs import nearest_neighbor_trees, page_rank
from ludomart.operators.joins import lookup_join, union_all
from ludomart.operators.overlap import BY_SHARED_COUNT, BY_JACCARD, top_related_items
from ludomart.operators.timelines import consecutive_pairs
from ludomart.plans.marts import build_game_catalog, read_mart
from ludomart.schemas import PURCHASES, REVIEW_MART, SALES_MART, SESSION_MART, SESSIONS
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop


def game_scorecard(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return sales, rating and playtime metrics per catalog game, and the number of buyers who never played.

    The three marts are unioned rather than joined to avoid fan-out between fact tables.
    """
    shop = open_shop(spark, data)
    game_user_key = "game_id", "user_id"
    facts = union_all(
        [
            read_mart(shop, SALES_MART, *game_user_key, "currency", "price_paid"),
            read_mart(shop, REVIEW_MART, *game_user_key, "rating"),
            read_mart(shop, SESSION_MART, *game_user_key, "duration_min"),
        ]
    )
    has_played = F.isnotnull("minutes")
    totals = (
        facts.groupBy(*game_user_key)
        .agg(
            F.count("price_paid").alias("purchases"),
            F.sum(F.when(F.col("currency") == "USD", F.col("price_paid"))).alias("usd"),
            F.count("rating").alias("reviews"),
            F.sum("rating").alias("points"),
            F.sum("duration_min").alias("minutes"),
        )
        .groupBy("game_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("purchases", "usd", "reviews", "points", "minutes")
            ),
            F.count_if(has_played).alias("players"),
            F.count_if((F.col("purchases") > 0) & ~has_played).alias("unplayed_buyers"),
        )
    )
    attributes = "game_title", "genre_name", "developer_name"
    return (
        build_game_catalog(shop, *attributes)
        .join(totals, "game_id", "left")
        .select(
            "game_id",
            *attributes,
            zero_if_null("purchases").alias("purchase_count"),
            as_total("usd").alias("usd_revenue"),
            zero_if_null("reviews").alias("review_count"),
            F.try_divide("points", "reviews").alias("avg_rating"),
            *(
                zero_if_null(name).alias(name)
                for name in ("players", "minutes", "unplayed_buyers")
            ),
        )
    )


def _read_game_ownership(shop: Shop) -> DataFrame:
    return shop.live(PURCHASES).select(
        F.col("user_id").alias("owner"), F.col("game_id").alias("item")
    )


def games_bought_together(
    spark: SparkSession, data: ShopOrPath, count: int = 5
) -> DataFrame:
    """Return the most frequently co-purchased games for each game, requiring at least two common buyers.

    ``lift`` is the ratio of observed co-purchases to the number expected by chance.
    """
    ownership = _read_game_ownership(open_shop(spark, data))
    total_buyers = ownership.agg(F.count_distinct("owner").cast("double")).scalar()
    lift = (
        F.col("shared")
        * total_buyers
        / (F.col("owners").cast("double") * F.col("other_owners"))
    )
    return top_related_items(ownership, BY_SHARED_COUNT, count).select(
        F.col("item").alias("game_id"),
        "position",
        F.col("other").alias("other_game_id"),
        F.col("shared").alias("common_buyers"),
        lift.alias("lift"),
    )


def game_families(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Cluster games into bundle candidates by linking each game to its nearest neighbor.

    Neighbors are ranked by the Jaccard similarity of their buyers and need at least two buyers in common.
    A family is a connected component of this graph, identified by its smallest game id.
    """
    ownership = _read_game_ownership(open_shop(spark, data))
    nearest_neighbors = (
        top_related_items(ownership, BY_JACCARD, 1)
        .select("item", "other")
        .toDF("node", "nearest")
    )
    games = ownership.select(F.col("item").alias("node")).distinct()
    trees = nearest_neighbor_trees(
        materialize(games.join(nearest_neighbors, "node", "left"))
    )
    families = trees.groupBy("root").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return lookup_join(trees, families, "root").select(
        F.col("node").alias("game_id"),
        F.col("nearest").alias("nearest_game_id"),
        "family_id",
        "family_size",
    )


def game_flow_rank(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Score games with PageRank over the game switches between each player's consecutive sessions.

    A game scores high if players switch to it, especially from other high-scoring games. The scores
    sum to 1, and ``switches_in`` and ``switches_out`` are the underlying switch counts.
    """
    sessions = open_shop(spark, data).live(SESSIONS)
    # Every session is the target of a transition, so games with no incoming switches are included too.
    transitions = materialize(
        consecutive_pairs(sessions, "user_id", "started_at", "id", "game_id")
        .groupBy("earlier", "later")
        .count()
    ).toDF("source", "target", "weight")
    is_switch = F.col("source") != F.col("target")
    edges = transitions.filter(is_switch)
    games = materialize(
        union_all(
            [
                transitions.select(
                    F.col("target").alias("node"),
                    F.when(is_switch, F.col("weight")).alias("switches_in"),
                ),
                edges.select(
                    F.col("source").alias("node"), F.col("weight").alias("switches_out")
                ),
            ]
        )
        .groupBy("node")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("switches_in", "switches_out")
            )
        )
    )
    return games.join(page_rank(games.select("node"), edges), "node").withColumnRenamed(
        "node", "game_id"
    )
