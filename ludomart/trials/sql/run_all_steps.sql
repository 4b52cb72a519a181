-- The marts by month, genre and country after a whole run.
WITH latest_users AS (
    SELECT * FROM (
        SELECT * FROM raw_users
        UNION ALL BY NAME
        SELECT id, username, coalesce(country, '') AS country, registered_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM users
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_purchases AS (
    SELECT * FROM (
        SELECT * FROM raw_purchases
        UNION ALL BY NAME
        SELECT id, user_id, game_id, price_paid, discount_pct, currency, purchased_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM purchases WHERE purchased_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM (
        SELECT * FROM raw_reviews
        UNION ALL BY NAME
        SELECT id, user_id, game_id, rating, is_positive::TINYINT AS is_positive, created_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM reviews WHERE created_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_sessions AS (
    SELECT * FROM (
        SELECT * FROM raw_game_sessions
        UNION ALL BY NAME
        SELECT id, user_id, game_id, started_at, ended_at, coalesce(duration_min, 0) AS duration_min,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM game_sessions WHERE started_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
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
SELECT mart, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, coalesce(ge.name, '') AS genre_name,
    coalesce(u.country, '') AS user_country, count(*) AS row_count, sum(measure)::DECIMAL(18, 2) AS measure
FROM facts f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2, 3, 4
