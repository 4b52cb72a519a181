-- The share of each month's new users who play in later months.
WITH members AS (
    SELECT id, strftime(registered_at AT TIME ZONE 'UTC', '%Y-%m') AS cohort,
        (registered_at AT TIME ZONE 'UTC')::DATE AS registered_on, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM users
),
offsets AS (
    SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', min(registered_on),
        (SELECT (max(started_at) AT TIME ZONE 'UTC')::DATE FROM game_sessions))))::INT AS month_offset
    FROM members GROUP BY 1, 2
),
active AS (
    SELECT cohort, date_diff('month', registered_on, (started_at AT TIME ZONE 'UTC')::DATE) AS month_offset, user_id
    FROM game_sessions JOIN members ON members.id = user_id
)
SELECT cohort, offsets.month_offset, cohort_size, count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM offsets LEFT JOIN active USING (cohort, month_offset)
GROUP BY 1, 2, 3
