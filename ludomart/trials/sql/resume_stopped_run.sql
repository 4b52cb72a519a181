-- Raw's current rows by month after a whole run, wherever it was interrupted.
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
current_rows AS (
    SELECT 'users' AS table_name, registered_at AS event_at, _loaded_at, 0::DECIMAL(18, 2) AS measure
    FROM latest_users
    UNION ALL
    SELECT 'purchases' AS table_name, purchased_at AS event_at, _loaded_at, price_paid::DECIMAL(18, 2) AS measure
    FROM latest_purchases
    UNION ALL
    SELECT 'reviews' AS table_name, created_at AS event_at, _loaded_at, rating::DECIMAL(18, 2) AS measure
    FROM latest_reviews
    UNION ALL
    SELECT 'game_sessions' AS table_name, started_at AS event_at, _loaded_at, duration_min::DECIMAL(18, 2) AS measure
    FROM latest_sessions
)
SELECT table_name, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, count(*) AS id_count,
    count(*) FILTER (_loaded_at = TIMESTAMPTZ '2026-01-05 03:00:00+00') AS reloaded,
    sum(measure)::DECIMAL(18, 2) AS measure
FROM current_rows
GROUP BY 1, 2
