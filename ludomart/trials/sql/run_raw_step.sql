-- Rows loaded, new ids and ids held per table after the raw step.
SELECT 'genres' AS table_name, count(*) AS rows_loaded, count(*) AS new_ids, count(*) AS ids_after
FROM genres
UNION ALL
SELECT 'developers' AS table_name, count(*) AS rows_loaded, count(*) AS new_ids, count(*) AS ids_after
FROM developers
UNION ALL
SELECT 'games' AS table_name, count(*) AS rows_loaded, count(*) AS new_ids, count(*) AS ids_after
FROM games
UNION ALL
SELECT 'users', count(*), count(*) FILTER (id NOT IN (SELECT id FROM raw_users)),
    count(*) FILTER (id NOT IN (SELECT id FROM raw_users)) + (SELECT count(DISTINCT id) FROM raw_users)
FROM users
UNION ALL
SELECT 'purchases', count(*), count(*) FILTER (id NOT IN (SELECT id FROM raw_purchases)),
    count(*) FILTER (id NOT IN (SELECT id FROM raw_purchases)) + (SELECT count(DISTINCT id) FROM raw_purchases)
FROM purchases WHERE purchased_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
UNION ALL
SELECT 'reviews', count(*), count(*) FILTER (id NOT IN (SELECT id FROM raw_reviews)),
    count(*) FILTER (id NOT IN (SELECT id FROM raw_reviews)) + (SELECT count(DISTINCT id) FROM raw_reviews)
FROM reviews WHERE created_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
UNION ALL
SELECT 'game_sessions', count(*), count(*) FILTER (id NOT IN (SELECT id FROM raw_game_sessions)),
    count(*) FILTER (id NOT IN (SELECT id FROM raw_game_sessions)) + (SELECT count(DISTINCT id) FROM raw_game_sessions)
FROM game_sessions WHERE started_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
