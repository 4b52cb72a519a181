-- The most sessions that each game had at once.
WITH closed AS (
    SELECT * FROM game_sessions WHERE ended_at > started_at
),
edges AS (
    SELECT game_id, started_at AS moment, 1 AS step FROM closed
    UNION ALL
    SELECT game_id, ended_at, -1 FROM closed
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY game_id ORDER BY moment) AS running FROM edges
)
SELECT game_id, max(running)::BIGINT AS peak_sessions, first(moment ORDER BY running DESC, moment) AS peak_at,
    count(*) FILTER (step = 1) AS session_count
FROM levels
GROUP BY 1
