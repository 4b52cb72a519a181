-- The raw ids and rows that the source has deleted, and those it still has.
WITH ids AS (
    SELECT 'users' AS table_name, arg_max(registered_at, _loaded_at) AS event_at, count(*) AS versions,
        id IN (SELECT id FROM users) AS stays
    FROM raw_users GROUP BY id
    UNION ALL
    SELECT 'purchases' AS table_name, arg_max(purchased_at, _loaded_at) AS event_at, count(*) AS versions,
        id IN (SELECT id FROM purchases) AS stays
    FROM raw_purchases GROUP BY id
    UNION ALL
    SELECT 'reviews' AS table_name, arg_max(created_at, _loaded_at) AS event_at, count(*) AS versions,
        id IN (SELECT id FROM reviews) AS stays
    FROM raw_reviews GROUP BY id
    UNION ALL
    SELECT 'game_sessions' AS table_name, arg_max(started_at, _loaded_at) AS event_at, count(*) AS versions,
        id IN (SELECT id FROM game_sessions) AS stays
    FROM raw_game_sessions GROUP BY id
)
SELECT table_name, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    count(*) FILTER (NOT stays) AS ids_removed, coalesce(sum(versions) FILTER (NOT stays), 0)::BIGINT AS rows_removed,
    count(*) FILTER (stays) AS ids_left, coalesce(sum(versions) FILTER (stays), 0)::BIGINT AS rows_left
FROM ids
GROUP BY 1, 2
