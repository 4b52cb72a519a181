"""Reports on the sales mart. String comparisons are exact and case-sensitive, so 'usd' is not 'USD'."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.functions.measures import (
    as_total,
    empty_if_null,
    zero_if_null,
    safe_divide,
    total,
)
from ludomart.functions.times import month_index, utc_month, year_month
from ludomart.operators.joins import lookup_join
from ludomart.operators.ranks import top_n_per_group
from ludomart.operators.versions import build_validity_periods
from ludomart.plans.marts import read_mart, with_game_attributes
from ludomart.schemas import MONTH_COLUMN, PURCHASES, SALES_MART, USERS
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, open_shop


def _sales_aggregates() -> list:
    return [F.count("*").alias("purchase_count"), total("price_paid").alias("revenue")]


def revenue_by_month_genre(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Aggregate purchases, buyers, revenue and average discount by month, genre and currency.

    This is the top-level sales overview. Free games count as purchases, and sales with an unknown
    genre are grouped under ''.
    """
    group_columns = MONTH_COLUMN, "genre_name", "currency"
    return (
        read_mart(
            open_shop(spark, data),
            SALES_MART,
            *group_columns,
            "user_id",
            "price_paid",
            "discount_pct"
        )
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct("user_id").alias("buyers"),
            total("price_paid").alias("revenue"),
            F.avg("discount_pct").alias("avg_discount_pct"),
        )
    )


def revenue_by_developer(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return monthly revenue, revenue share and previous-month revenue per developer name and currency.

    ``month_share`` is relative to the month's total revenue in that currency, and null if the total is 0.
    A month without sales has no row, and the following month gets a ``previous_revenue`` of 0.
    """
    sales = read_mart(
        open_shop(spark, data),
        SALES_MART,
        "developer_name",
        "currency",
        "purchase_date",
        "price_paid",
    )
    monthly_sales = sales.groupBy(
        "developer_name", "currency", F.trunc("purchase_date", "month").alias("month")
    ).agg(*_sales_aggregates())
    previous_month_window = (
        Window.partitionBy("developer_name", "currency")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_sales.select(
        "developer_name",
        "currency",
        year_month("month").alias(MONTH_COLUMN),
        "purchase_count",
        "revenue",
        safe_divide(
            F.col("revenue"),
            F.sum("revenue").over(Window.partitionBy("currency", "month")),
        ).alias("month_share"),
        as_total(F.sum("revenue").over(previous_month_window)).alias(
            "previous_revenue"
        ),
    )


def revenue_country_genre_totals(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Aggregate revenue and distinct buyers by country and genre, with subtotals and a total per currency.

    Rolled-up columns contain '*'.
    """
    country, genre = "user_country", "genre_name"
    sales = read_mart(
        open_shop(spark, data),
        SALES_MART,
        "currency",
        country,
        genre,
        "user_id",
        "price_paid",
    )
    levels = {
        "detail": [country, genre],
        "country": [country],
        "genre": [genre],
        "total": [],
    }
    return (
        sales.groupingSets(
            [["currency", *group_columns] for group_columns in levels.values()],
            "currency",
            country,
            genre,
        )
        .agg(
            F.lit(list(levels))[F.grouping(country) * 2 + F.grouping(genre)].alias(
                "level"
            ),
            F.count("*").alias("purchase_count"),
            F.count_distinct("user_id").alias("buyers"),
            total("price_paid").alias("revenue"),
        )
        .fillna("*", [country, genre])
        .select(
            "currency", "level", country, genre, "purchase_count", "buyers", "revenue"
        )
    )


def revenue_by_platform(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return monthly revenue per platform and currency, and the portion that comes from exclusives.

    A purchase is attributed in full to each of its game's platforms, or to '' if there are none, so the
    sum across platforms can exceed actual sales. A game is exclusive if it lists only one platform.
    """
    sales = read_mart(
        open_shop(spark, data),
        SALES_MART,
        "platform",
        MONTH_COLUMN,
        "currency",
        "price_paid",
    )
    return (
        sales.groupBy("platform", MONTH_COLUMN, "currency")
        .agg(*_sales_aggregates())
        .withColumn("platforms", F.array_distinct(F.array_compact("platform")))
        .withColumn("platform", F.explode_outer("platforms"))
        .groupBy(empty_if_null("platform").alias("platform"), MONTH_COLUMN, "currency")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            total("revenue").alias("revenue"),
            total(F.when(F.size("platforms") == 1, F.col("revenue"))).alias(
                "exclusive_revenue"
            ),
        )
    )


def platform_purchases(
    spark: SparkSession, data: ShopOrPath, platform: str = "windows"
) -> DataFrame:
    """Return the purchases of games available on ``platform``.

    Matching is exact and case-sensitive. A purchase appears once even if its game has duplicate platforms.
    """
    columns = "id", "purchase_date", "game_id", "game_title", "price_paid", "currency"
    sales = read_mart(open_shop(spark, data), SALES_MART, *columns, "platform")
    return sales.filter(F.array_contains("platform", platform)).select(*columns)


def daily_revenue_trend(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return daily revenue per currency from the first sale to the last, with rolling and month-to-date totals.

    Days without sales are zero-filled, so the result can be charted directly. ``revenue_7d`` covers the
    current day and the six before it, and ``revenue_month_to_date`` resets on the first of each month.
    """
    date_column = "purchase_date"
    sales = read_mart(
        open_shop(spark, data), SALES_MART, "currency", date_column, "price_paid"
    )
    daily_sales = materialize(
        sales.groupBy("currency", date_column).agg(*_sales_aggregates())
    )
    date_spine = (
        daily_sales.agg(
            F.collect_set("currency").alias("currencies"),
            F.sequence(F.min(date_column), F.max(date_column)).alias("days"),
        )
        .select(F.explode("currencies").alias("currency"), "days")
        .select("currency", F.explode("days").alias(date_column))
    )
    rolling_7d_window = (
        Window.partitionBy("currency").orderBy(date_column).rowsBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "currency", F.trunc(date_column, "month")
    ).orderBy(date_column)
    return date_spine.join(daily_sales, ["currency", date_column], "left").select(
        "currency",
        date_column,
        zero_if_null("purchase_count").alias("purchase_count"),
        as_total("revenue").alias("revenue"),
        as_total(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
        as_total(F.sum("revenue").over(month_to_date_window)).alias(
            "revenue_month_to_date"
        ),
    )


def top_games_by_month(
    spark: SparkSession, data: ShopOrPath, count: int = 10
) -> DataFrame:
    """Return the best-selling games per month and genre, ranked by purchase count across all currencies.

    Ties are broken by game id, so positions are unique within each group.
    """
    shop = open_shop(spark, data)
    sales = read_mart(shop, SALES_MART, MONTH_COLUMN, "game_id")
    purchase_counts = sales.groupBy(MONTH_COLUMN, "game_id").agg(
        F.count("*").alias("purchase_count")
    )
    enriched = with_game_attributes(purchase_counts, shop, "genre_name", "game_title")
    return top_n_per_group(
        enriched,
        [MONTH_COLUMN, "genre_name"],
        [F.desc("purchase_count"), F.asc("game_id")],
        count,
    ).select(
        MONTH_COLUMN,
        "genre_name",
        "position",
        "game_id",
        "game_title",
        "purchase_count",
    )


def revenue_by_discount(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Aggregate purchases, revenue and first purchases by genre, currency and discount level.

    Every purchase at a user's earliest purchase timestamp (their first cart) counts as a first purchase.
    """
    shop = open_shop(spark, data)
    purchases = materialize(shop.current(PURCHASES).select(PURCHASES.values))
    first_carts = purchases.groupBy("user_id").agg(
        F.min("purchased_at").alias("purchased_at"), F.lit(1).alias("first")
    )
    return (
        with_game_attributes(
            lookup_join(purchases, first_carts, "user_id", "purchased_at"),
            shop,
            "genre_name",
        )
        .groupBy("genre_name", "currency", "discount_pct")
        .agg(*_sales_aggregates(), F.count("first").alias("first_purchases"))
    )


def revenue_by_country_at_purchase(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return monthly revenue by the buyer's country at purchase time, whereas the mart uses the current one.

    A purchase that predates a user's first snapshot uses that snapshot's country. ``moved_count``
    counts the purchases that the mart attributes to a different country.
    """
    shop = open_shop(spark, data)
    country_history = F.sort_array(
        F.collect_list(F.struct("valid_from", "country"))
    ).alias("periods")
    # The arrays stay small: a user has at most one validity period per snapshot, and usually just one.
    users = (
        build_validity_periods(shop.history(USERS), "country")
        .groupBy(F.col("id").alias("user_id"))
        .agg(country_history)
    )
    periods = F.col("periods")
    started_period_count = F.size(
        F.filter(periods, lambda period: period.valid_from <= F.col("purchased_at"))
    )
    country_at_purchase = F.get(
        periods, F.greatest(started_period_count - 1, F.lit(0))
    ).country
    return (
        lookup_join(shop.current(PURCHASES), users, "user_id")
        .withColumns(
            {
                "country": country_at_purchase,
                "country_now": F.element_at(periods, -1).country,
            }
        )
        .groupBy(
            utc_month("purchased_at").alias(MONTH_COLUMN),
            empty_if_null("country").alias("country"),
            "currency",
        )
        .agg(
            *_sales_aggregates(),
            F.count_if(F.col("country") != F.col("country_now")).alias("moved_count")
        )
    )
