-- The marts as rebuilt with and without one load run, compared row by row.
WITH states(is_after) AS (VALUES (false), (true)),
latest_genres AS (
    SELECT * FROM (
        SELECT * FROM raw_genres, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_developers AS (
    SELECT * FROM (
        SELECT * FROM raw_developers, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_games AS (
    SELECT * FROM (
        SELECT * FROM raw_games, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM (
        SELECT * FROM raw_users, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_purchases AS (
    SELECT * FROM (
        SELECT * FROM raw_purchases, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM (
        SELECT * FROM raw_reviews, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
    )
    QUALIFY row_number() OVER (PARTITION BY is_after, id ORDER BY _loaded_at DESC) = 1
),
latest_game_sessions AS (
    SELECT * FROM (
        SELECT * FROM raw_game_sessions, states WHERE NOT is_after OR _loaded_at <> TIMESTAMPTZ '2026-01-01 03:01:18+00'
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
new_rows AS (SELECT * EXCLUDE (is_after) FROM marts WHERE is_after),
old_months AS (
    SELECT mart, o.year_month, count(*) AS rows_before, count(*) FILTER (n.id IS NULL) AS removed,
        count(n.id) FILTER (o IS DISTINCT FROM n) AS reverted
    FROM old_rows o LEFT JOIN new_rows n USING (mart, id)
    GROUP BY 1, 2
),
new_months AS (SELECT mart, year_month, count(*) AS rows_after, sum(measure) AS measure FROM new_rows GROUP BY 1, 2)
SELECT mart, year_month, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    coalesce(measure, 0)::DECIMAL(18, 2) AS measure_after, coalesce(removed, 0) AS removed,
    coalesce(reverted, 0) AS reverted
FROM old_months FULL JOIN new_months USING (mart, year_month)
