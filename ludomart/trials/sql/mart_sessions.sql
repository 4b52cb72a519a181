-- The session mart.
WITH latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS session_date,
    strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    user_id, coalesce(u.country, '') AS user_country, game_id, coalesce(g.title, '') AS game_title,
    coalesce(ge.name, '') AS genre_name, duration_min, TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _updated_at, f.id
FROM latest_sessions f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
