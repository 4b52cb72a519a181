-- The marts by month when built from raw as it is.
WITH latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
facts AS (
    SELECT 'fact_purchases' AS mart, purchased_at AS event_at, user_id, game_id, price_paid::DECIMAL(18, 2) AS measure
    FROM latest_purchases
    UNION ALL
    SELECT 'fact_reviews' AS mart, created_at AS event_at, user_id, game_id, rating::DECIMAL(18, 2) AS measure
    FROM latest_reviews
    UNION ALL
    SELECT 'fact_sessions' AS mart, started_at AS event_at, user_id, game_id, duration_min::DECIMAL(18, 2) AS measure
    FROM latest_sessions
)
SELECT mart, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT game_id) AS game_count,
    count(*) FILTER (coalesce(u.country, '') = '') AS blank_countries,
    count(*) FILTER (coalesce(ge.name, '') = '') AS blank_genres,
    sum(measure)::DECIMAL(18, 2) AS measure
FROM facts f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2
