-- What every past run appended.
WITH versions AS (
    SELECT 'users' AS table_name, id, _loaded_at, count(*) AS row_count,
        to_json(row(username, country, registered_at))::VARCHAR AS content
    FROM raw_users GROUP BY id, _loaded_at, content
    UNION ALL
    SELECT 'purchases' AS table_name, id, _loaded_at, count(*) AS row_count,
        to_json(row(user_id, game_id, price_paid, discount_pct, currency, purchased_at))::VARCHAR AS content
    FROM raw_purchases GROUP BY id, _loaded_at, content
    UNION ALL
    SELECT 'reviews' AS table_name, id, _loaded_at, count(*) AS row_count,
        to_json(row(user_id, game_id, rating, is_positive, created_at))::VARCHAR AS content
    FROM raw_reviews GROUP BY id, _loaded_at, content
    UNION ALL
    SELECT 'game_sessions' AS table_name, id, _loaded_at, count(*) AS row_count,
        to_json(row(user_id, game_id, started_at, ended_at, duration_min))::VARCHAR AS content
    FROM raw_game_sessions GROUP BY id, _loaded_at, content
),
followed AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, id ORDER BY _loaded_at) AS previous FROM versions
)
SELECT table_name, _loaded_at AS loaded_at, sum(row_count)::BIGINT AS row_count,
    (sum(row_count) - count(*))::BIGINT AS copies, count(*) FILTER (previous IS NULL) AS new_ids,
    count(*) FILTER (previous <> content) AS changed_ids, count(*) FILTER (previous = content) AS unchanged_ids
FROM followed
GROUP BY 1, 2
