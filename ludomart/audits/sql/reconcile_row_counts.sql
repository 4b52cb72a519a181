-- Source rows, raw rows and raw ids per table and month.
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
counted AS (
    SELECT 'users' AS table_name, registered_at AS event_at, 'source' AS kind FROM users
    UNION ALL
    SELECT 'users', registered_at, 'version' FROM raw_users
    UNION ALL
    SELECT 'users', registered_at, 'id' FROM latest_users
    UNION ALL
    SELECT 'purchases' AS table_name, purchased_at AS event_at, 'source' AS kind FROM purchases
    UNION ALL
    SELECT 'purchases', purchased_at, 'version' FROM raw_purchases
    UNION ALL
    SELECT 'purchases', purchased_at, 'id' FROM latest_purchases
    UNION ALL
    SELECT 'reviews' AS table_name, created_at AS event_at, 'source' AS kind FROM reviews
    UNION ALL
    SELECT 'reviews', created_at, 'version' FROM raw_reviews
    UNION ALL
    SELECT 'reviews', created_at, 'id' FROM latest_reviews
    UNION ALL
    SELECT 'game_sessions' AS table_name, started_at AS event_at, 'source' AS kind FROM game_sessions
    UNION ALL
    SELECT 'game_sessions', started_at, 'version' FROM raw_game_sessions
    UNION ALL
    SELECT 'game_sessions', started_at, 'id' FROM latest_sessions
)
SELECT table_name, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    count(*) FILTER (kind = 'source') AS source_rows, count(*) FILTER (kind = 'version') AS raw_rows,
    count(*) FILTER (kind = 'id') AS raw_ids, source_rows - raw_ids AS difference
FROM counted
GROUP BY 1, 2
