-- The rows that each look-back length reads, repairs and leaves wrong.
WITH latest_purchases AS (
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
compared AS (
    SELECT 'purchases' AS table_name, coalesce(s.id, r.id) AS id, coalesce(s.purchased_at, r.purchased_at) AS event_at,
        CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'deleted'
            WHEN s.user_id IS DISTINCT FROM r.user_id
                OR s.game_id IS DISTINCT FROM r.game_id
                OR s.price_paid IS DISTINCT FROM r.price_paid
                OR s.discount_pct IS DISTINCT FROM r.discount_pct
                OR s.currency IS DISTINCT FROM r.currency
                OR s.purchased_at IS DISTINCT FROM r.purchased_at THEN 'stale' END AS problem
    FROM (SELECT id, user_id, game_id, price_paid, discount_pct, currency, purchased_at FROM purchases) s
    LEFT JOIN latest_purchases r ON r.id = s.id
    UNION ALL
    SELECT 'reviews' AS table_name, coalesce(s.id, r.id) AS id, coalesce(s.created_at, r.created_at) AS event_at,
        CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'deleted'
            WHEN s.user_id IS DISTINCT FROM r.user_id
                OR s.game_id IS DISTINCT FROM r.game_id
                OR s.rating IS DISTINCT FROM r.rating
                OR s.is_positive IS DISTINCT FROM r.is_positive
                OR s.created_at IS DISTINCT FROM r.created_at THEN 'stale' END AS problem
    FROM (SELECT id, user_id, game_id, rating, is_positive::TINYINT AS is_positive, created_at FROM reviews) s
    LEFT JOIN latest_reviews r ON r.id = s.id
    UNION ALL
    SELECT 'game_sessions' AS table_name, coalesce(s.id, r.id) AS id, coalesce(s.started_at, r.started_at) AS event_at,
        CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'deleted'
            WHEN s.user_id IS DISTINCT FROM r.user_id
                OR s.game_id IS DISTINCT FROM r.game_id
                OR s.started_at IS DISTINCT FROM r.started_at
                OR s.ended_at IS DISTINCT FROM r.ended_at
                OR s.duration_min IS DISTINCT FROM r.duration_min THEN 'stale' END AS problem
    FROM (SELECT * REPLACE (coalesce(duration_min, 0) AS duration_min) FROM game_sessions) s
    LEFT JOIN latest_sessions r ON r.id = s.id
),
windows AS (
    SELECT table_name, lookback_days, TIMESTAMPTZ '2026-01-05 03:00:00+00' - to_hours(24 * lookback_days) AS since
    FROM unnest(['purchases', 'reviews', 'game_sessions']) t(table_name),
        unnest([1, 7, 14, 30, 90, 365]) d(lookback_days)
)
SELECT table_name, lookback_days, count(*) FILTER (event_at >= since) AS rows_read,
    count(*) FILTER (event_at >= since AND problem = 'missing') AS missing_fixed,
    count(*) FILTER (event_at >= since AND problem = 'stale') AS stale_fixed,
    count(*) FILTER (event_at < since AND problem IS NOT NULL) AS still_wrong
FROM windows LEFT JOIN compared USING (table_name)
GROUP BY 1, 2
