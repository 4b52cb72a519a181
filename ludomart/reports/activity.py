"""Reports on play sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null, safe_divide
from ludomart.operators.timelines import daily_coverage, peak_concurrency
from ludomart.plans.marts import read_mart, with_game_attributes
from ludomart.schemas import SESSION_MART, SESSIONS
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop

# Rolling window lengths, in days, for active player counts.
ACTIVE_PERIODS = (1, 7, 30)


def activity_by_genre_game(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return each played game's sessions, players, minutes and share of its genre's minutes.

    Reads the raw layer because the mart does not distinguish open sessions from zero-minute sessions.
    """
    shop = open_shop(spark, data)
    is_open = F.isnull("ended_at")
    game_stats = (
        shop.current(SESSIONS)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("user_id").alias("players"),
            F.sum("duration_min").alias("minutes"),
            F.count_if(is_open).alias("open_sessions"),
            F.avg(F.when(~is_open, F.col("duration_min"))).alias("avg_closed_minutes"),
        )
    )
    genre_share = safe_divide(
        F.col("minutes"), F.sum("minutes").over(Window.partitionBy("genre_name"))
    )
    return with_game_attributes(game_stats, shop, "genre_name", "game_title").select(
        "game_id",
        "genre_name",
        "game_title",
        *game_stats.columns[1:],
        genre_share.alias("genre_share"),
    )


def daily_active_players(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active player counts and new player counts for every day.

    For any date, a user is counted once, via their most recent active day. It is therefore enough to
    aggregate users by active day and by the gap until their next active day.
    """
    day = F.col("session_date")
    max_period = max(ACTIVE_PERIODS)
    user_window = Window.partitionBy("user_id").orderBy(day)
    activity_gaps = materialize(
        read_mart(open_shop(spark, data), SESSION_MART, "user_id", "session_date")
        .distinct()
        .select(
            day,
            F.least(
                F.datediff(F.lead(day).over(user_window), day), F.lit(max_period)
            ).alias("days_until_next"),
            F.lag(day).over(user_window).isNull().alias("is_first"),
        )
        .groupBy(day, "days_until_next")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    day_offset = F.col("days_later")
    counts = (
        activity_gaps.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days_until_next") - 1))
        )
        .groupBy(F.date_add(day, day_offset).alias("session_date"))
        .agg(
            *(
                F.sum(F.when(day_offset < days, F.col("users"))).alias(
                    f"players_{days}d"
                )
                for days in ACTIVE_PERIODS
            ),
            F.sum(F.when(day_offset == 0, F.col("newcomers"))).alias("new_players"),
        )
    )
    date_spine = activity_gaps.agg(
        F.sequence(F.min(day), F.max(day)).alias("days")
    ).select(F.explode("days").alias("session_date"))
    return date_spine.join(counts, "session_date", "left").select(
        day, *(zero_if_null(name).alias(name) for name in counts.columns[1:])
    )


def _read_closed_sessions(shop: Shop) -> DataFrame:
    return shop.live(SESSIONS).filter(F.col("ended_at") > F.col("started_at"))


def peak_concurrent_sessions(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return each game's peak number of concurrent closed sessions and when it was first reached.

    This is the load that a game's servers must be sized for. A session that starts exactly when another
    ends does not overlap it.
    """
    peaks = peak_concurrency(
        _read_closed_sessions(open_shop(spark, data)),
        "game_id",
        "started_at",
        "ended_at",
    )
    return peaks.withColumnsRenamed({"peak": "peak_sessions", "spans": "session_count"})


def net_playtime_by_day(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return net playtime (overlaps counted once) and gross playtime (all sessions summed) per user and day.

    Sessions are split at midnight, and open sessions are excluded. If ``gross_micros`` is well above
    ``net_micros``, the account is probably shared.
    """
    daily_playtime = daily_coverage(
        _read_closed_sessions(open_shop(spark, data)),
        "user_id",
        "started_at",
        "ended_at",
    )
    return daily_playtime.withColumnRenamed("day", "play_date")
