-- Sessions, players and minutes per game.
WITH latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
played AS (
    SELECT game_id, coalesce(ge.name, '') AS genre_name, coalesce(g.title, '') AS game_title,
        count(*) AS session_count, count(DISTINCT user_id) AS players, sum(duration_min)::BIGINT AS minutes,
        count(*) FILTER (ended_at IS NULL) AS open_sessions,
        avg(duration_min) FILTER (ended_at IS NOT NULL) AS avg_closed_minutes
    FROM latest_sessions f
    LEFT JOIN games g ON g.id = f.game_id
    LEFT JOIN genres ge ON ge.id = g.genre_id
    GROUP BY 1, 2, 3
)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY genre_name), 0) AS genre_share
FROM played
