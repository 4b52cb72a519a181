-- The sessions whose player's country a new user snapshot changes.
WITH latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT f.id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, user_id, duration_min,
    coalesce(u.country, '') AS old_country, coalesce(n.country, '') AS new_country
FROM latest_sessions f
LEFT JOIN latest_users u ON u.id = f.user_id
JOIN users n ON n.id = f.user_id
WHERE coalesce(u.country, '') <> coalesce(n.country, '')
