-- The tables of a new warehouse and their rows after its first run.
WITH facts AS (
    SELECT 'purchases' AS name, 'fact_purchases' AS mart, count(*) AS row_count
    FROM purchases WHERE purchased_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    UNION ALL
    SELECT 'reviews' AS name, 'fact_reviews' AS mart, count(*) AS row_count
    FROM reviews WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    UNION ALL
    SELECT 'game_sessions' AS name, 'fact_sessions' AS mart, count(*) AS row_count
    FROM game_sessions WHERE started_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT 'tmp' AS layer, name AS table_name, row_count FROM facts
UNION ALL
SELECT 'raw', name, row_count FROM facts
UNION ALL
SELECT 'mart', mart, row_count FROM facts
UNION ALL
SELECT 'raw', 'genres', count(*) FROM genres
UNION ALL
SELECT 'raw', 'developers', count(*) FROM developers
UNION ALL
SELECT 'raw', 'games', count(*) FROM games
UNION ALL
SELECT 'raw', 'users', count(*) FROM users
