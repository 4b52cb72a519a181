-- Sessions and minutes per day and country in a range of days.
WITH latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
mart AS (
    SELECT (started_at AT TIME ZONE 'UTC')::DATE AS session_date, coalesce(u.country, '') AS user_country, duration_min
    FROM latest_sessions f
    LEFT JOIN latest_users u ON u.id = f.user_id
)
SELECT session_date, user_country, (year(session_date) * 100 + month(session_date))::INT AS month_key,
    count(*) AS session_count, sum(duration_min)::BIGINT AS minutes
FROM mart
WHERE session_date BETWEEN DATE '2025-06-15' AND DATE '2025-08-10'
GROUP BY 1, 2
