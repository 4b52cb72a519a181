-- How many of raw's current rows break each rule.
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
)
SELECT 'purchases' AS table_name, 'discount_range' AS rule, count(*) AS rows_checked,
    count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100) AS violations
FROM latest_purchases
UNION ALL
SELECT 'reviews' AS table_name, 'rating_range' AS rule, count(*) AS rows_checked,
    count(*) FILTER (rating NOT BETWEEN 1 AND 10) AS violations
FROM latest_reviews
UNION ALL
SELECT 'game_sessions' AS table_name, 'end_after_start' AS rule, count(*) AS rows_checked,
    count(*) FILTER (ended_at <= started_at) AS violations
FROM latest_sessions
UNION ALL
SELECT 'purchases' AS table_name, 'pair_unique' AS rule, count(*) AS rows_checked,
    count(*) FILTER (holders > 1) AS violations
FROM (SELECT count(*) OVER (PARTITION BY user_id, game_id) AS holders FROM latest_purchases)
UNION ALL
SELECT 'reviews' AS table_name, 'pair_unique' AS rule, count(*) AS rows_checked,
    count(*) FILTER (holders > 1) AS violations
FROM (SELECT count(*) OVER (PARTITION BY user_id, game_id) AS holders FROM latest_reviews)
UNION ALL
SELECT 'users' AS table_name, 'username_unique' AS rule, count(*) AS rows_checked,
    count(*) FILTER (holders > 1) AS violations
FROM (SELECT count(*) OVER (PARTITION BY username) AS holders FROM latest_users)
UNION ALL
SELECT 'purchases' AS table_name, 'user_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (user_id NOT IN (SELECT id FROM raw_users)) AS violations
FROM latest_purchases
UNION ALL
SELECT 'purchases' AS table_name, 'game_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (game_id NOT IN (SELECT id FROM games)) AS violations
FROM latest_purchases
UNION ALL
SELECT 'reviews' AS table_name, 'user_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (user_id NOT IN (SELECT id FROM raw_users)) AS violations
FROM latest_reviews
UNION ALL
SELECT 'reviews' AS table_name, 'game_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (game_id NOT IN (SELECT id FROM games)) AS violations
FROM latest_reviews
UNION ALL
SELECT 'game_sessions' AS table_name, 'user_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (user_id NOT IN (SELECT id FROM raw_users)) AS violations
FROM latest_sessions
UNION ALL
SELECT 'game_sessions' AS table_name, 'game_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (game_id NOT IN (SELECT id FROM games)) AS violations
FROM latest_sessions
UNION ALL
SELECT 'games' AS table_name, 'developer_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (developer_id NOT IN (SELECT id FROM developers)) AS violations
FROM games
UNION ALL
SELECT 'games' AS table_name, 'genre_exists' AS rule, count(*) AS rows_checked,
    count(*) FILTER (genre_id NOT IN (SELECT id FROM genres)) AS violations
FROM games
