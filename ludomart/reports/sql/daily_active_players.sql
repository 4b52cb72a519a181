-- Daily, weekly and monthly active players.
WITH latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
active AS (
    SELECT DISTINCT user_id, (started_at AT TIME ZONE 'UTC')::DATE AS day,
        min(day) OVER (PARTITION BY user_id) AS first_day
    FROM latest_sessions
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS session_date FROM active
)
SELECT session_date, count(DISTINCT user_id) FILTER (day = session_date) AS players_1d,
    count(DISTINCT user_id) FILTER (day > session_date - 7) AS players_7d, count(DISTINCT user_id) AS players_30d,
    count(DISTINCT user_id) FILTER (first_day = session_date) AS new_players
FROM calendar LEFT JOIN active ON day BETWEEN session_date - 29 AND session_date
GROUP BY 1
