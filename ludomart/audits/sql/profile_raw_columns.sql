-- Nulls, blanks, distinct values and the commonest value's count per raw column.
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
cells AS (
    SELECT 'raw_users' AS table_name, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR FROM latest_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_purchases' AS table_name, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR FROM latest_purchases)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews' AS table_name, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR FROM latest_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_game_sessions' AS table_name, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR FROM latest_sessions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
),
profiled AS (
    SELECT 'raw_users' AS table_name, column_name FROM (DESCRIBE raw_users)
    UNION ALL
    SELECT 'raw_purchases' AS table_name, column_name FROM (DESCRIBE raw_purchases)
    UNION ALL
    SELECT 'raw_reviews' AS table_name, column_name FROM (DESCRIBE raw_reviews)
    UNION ALL
    SELECT 'raw_game_sessions' AS table_name, column_name FROM (DESCRIBE raw_game_sessions)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS blank_count, count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM profiled LEFT JOIN frequencies USING (table_name, column_name)
WHERE column_name <> '_loaded_at'
GROUP BY 1, 2
