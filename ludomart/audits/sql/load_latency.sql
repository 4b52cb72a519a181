-- The hours from an event to its first load, per fact table and month.
WITH versions AS (
    SELECT 'purchases' AS table_name, id, purchased_at AS event_at, _loaded_at FROM raw_purchases
    UNION ALL
    SELECT 'reviews', id, created_at, _loaded_at FROM raw_reviews
    UNION ALL
    SELECT 'game_sessions', id, started_at, _loaded_at FROM raw_game_sessions
),
first_loads AS (
    SELECT *, (epoch_us(_loaded_at) - epoch_us(event_at)) / 3600e6 AS waited FROM versions
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY _loaded_at) = 1
)
SELECT table_name, strftime(event_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    count(*) AS id_count, avg(waited) AS avg_hours, max(waited) AS max_hours
FROM first_loads
GROUP BY 1, 2
