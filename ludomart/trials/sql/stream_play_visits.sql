-- Each player's visits, which end after half an hour without play.
WITH spans AS (
    SELECT id, user_id, game_id, started_at, greatest(started_at, ended_at) AS ended_at FROM game_sessions
),
marked AS (
    SELECT *, started_at > INTERVAL 30 MINUTE + max(ended_at) OVER (
        PARTITION BY user_id ORDER BY started_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens_visit
    FROM spans
),
numbered AS (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY user_id ORDER BY started_at) AS visit FROM marked
)
SELECT user_id, min(started_at) AS visit_start, max(ended_at) AS visit_end,
    count(*) AS session_count, count(DISTINCT game_id) AS game_count
FROM numbered
GROUP BY user_id, visit
