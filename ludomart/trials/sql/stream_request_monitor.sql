-- Requests, and those that lack a required field, per sliding hour and target.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, coalesce(target, '') AS target,
        CASE insert_requests.target
            WHEN 'purchases' THEN user_id IS NULL OR game_id IS NULL OR price_paid IS NULL
            WHEN 'reviews' THEN user_id IS NULL OR game_id IS NULL OR rating IS NULL
            WHEN 'game_sessions' THEN user_id IS NULL OR game_id IS NULL
            WHEN 'users' THEN username IS NULL OR email IS NULL
        END AS incomplete
    FROM insert_requests
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM requests
)
SELECT window_start, target, count(*) AS request_count, count(*) FILTER (incomplete) AS incomplete_count
FROM windowed
GROUP BY 1, 2
