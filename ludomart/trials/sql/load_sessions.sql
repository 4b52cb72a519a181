-- Raw's latest sessions after the next run.
WITH loaded AS (
    SELECT * FROM (
        SELECT * FROM raw_game_sessions
        UNION ALL BY NAME
        SELECT id, user_id, game_id, started_at, ended_at, coalesce(duration_min, 0) AS duration_min,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM game_sessions WHERE started_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT * FROM loaded
