-- The mart rows whose game looks different once the catalog has been loaded.
WITH states(is_after) AS (VALUES (false), (true)),
latest_genres AS (
    SELECT * FROM (
        SELECT * FROM raw_genres, states
        UNION ALL BY NAME
        SELECT *, true AS is_after,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM genres
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_developers AS (
    SELECT * FROM (
        SELECT * FROM raw_developers, states
        UNION ALL BY NAME
        SELECT *, true AS is_after,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM developers
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_games AS (
    SELECT * FROM (
        SELECT * FROM raw_games, states
        UNION ALL BY NAME
        SELECT *, true AS is_after,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM games
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM (
        SELECT * FROM raw_users, states
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_purchases AS (
    SELECT * FROM (
        SELECT * FROM raw_purchases, states
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM (
        SELECT * FROM raw_reviews, states
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_game_sessions AS (
    SELECT * FROM (
        SELECT * FROM raw_game_sessions, states
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
facts AS (
    SELECT is_after, 'fact_purchases' AS mart, id, purchased_at AS event_at, user_id, game_id,
        price_paid::DECIMAL(18, 2) AS measure, discount_pct || ' ' || currency AS details
    FROM latest_purchases
    UNION ALL
    SELECT is_after, 'fact_reviews', id, created_at, user_id, game_id, rating, is_positive::VARCHAR FROM latest_reviews
    UNION ALL
    SELECT is_after, 'fact_sessions', id, started_at, user_id, game_id, duration_min, '' FROM latest_game_sessions
),
marts AS (
    SELECT f.* EXCLUDE (event_at), (event_at AT TIME ZONE 'UTC')::DATE AS event_date,
        strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, coalesce(u.country, '') AS user_country,
        coalesce(g.title, '') AS game_title, coalesce(ge.name, '') AS genre_name,
        CASE mart WHEN 'fact_purchases' THEN coalesce(d.name, '') END AS developer_name,
        CASE mart WHEN 'fact_purchases' THEN coalesce(g.platform, []) END AS platform
    FROM facts f
    LEFT JOIN latest_users u ON u.is_after = f.is_after AND u.id = f.user_id
    LEFT JOIN latest_games g ON g.is_after = f.is_after AND g.id = f.game_id
    LEFT JOIN latest_genres ge ON ge.is_after = f.is_after AND ge.id = g.genre_id
    LEFT JOIN latest_developers d ON d.is_after = f.is_after AND d.id = g.developer_id
),
old_rows AS (SELECT * EXCLUDE (is_after) FROM marts WHERE NOT is_after),
new_rows AS (SELECT * EXCLUDE (is_after) FROM marts WHERE is_after)
SELECT mart, id, n.year_month, n.game_id, o.game_title AS old_game_title, n.game_title AS new_game_title,
    o.genre_name AS old_genre_name, n.genre_name AS new_genre_name, o.developer_name AS old_developer_name,
    n.developer_name AS new_developer_name, o.platform AS old_platform, n.platform AS new_platform
FROM new_rows n JOIN old_rows o USING (mart, id)
WHERE o IS DISTINCT FROM n
