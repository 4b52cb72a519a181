-- Each user's time in play per day, net and gross of overlaps.
WITH days AS (
    SELECT user_id, epoch_us(started_at) AS first_micro, epoch_us(ended_at) AS last_micro,
        unnest(generate_series(
            (started_at AT TIME ZONE 'UTC')::DATE, (ended_at AT TIME ZONE 'UTC')::DATE, INTERVAL 1 DAY
        )) AS midnight
    FROM game_sessions WHERE ended_at > started_at
),
edges AS (
    SELECT user_id, midnight::DATE AS play_date, greatest(first_micro, epoch_us(midnight)) AS moment, 1 AS step
    FROM days
    UNION ALL
    SELECT user_id, midnight::DATE, least(last_micro, epoch_us(midnight) + 86400000000), -1 FROM days
),
stretches AS (
    SELECT user_id, play_date, sum(sum(step)) OVER in_order AS running, lead(moment) OVER in_order - moment AS micros
    FROM edges GROUP BY user_id, play_date, moment
    WINDOW in_order AS (PARTITION BY user_id, play_date ORDER BY moment)
)
SELECT user_id, play_date, sum(micros)::BIGINT AS net_micros, sum(running * micros)::BIGINT AS gross_micros
FROM stretches
WHERE running > 0
GROUP BY 1, 2
