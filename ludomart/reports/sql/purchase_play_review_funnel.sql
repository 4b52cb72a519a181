-- How many purchases were played and then reviewed.
WITH played AS (
    SELECT *, (SELECT min(started_at) FROM game_sessions s
        WHERE s.user_id = p.user_id AND s.game_id = p.game_id AND started_at >= purchased_at) AS first_play
    FROM purchases p
),
journeys AS (
    SELECT *, EXISTS (SELECT 1 FROM reviews r
        WHERE r.user_id = p.user_id AND r.game_id = p.game_id AND r.created_at >= first_play) AS was_reviewed
    FROM played p
)
SELECT coalesce(ge.name, '') AS genre_name, strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    count(*) AS purchased, count(first_play) AS played, count(*) FILTER (was_reviewed) AS reviewed,
    avg((epoch_us(first_play) - epoch_us(purchased_at)) / 3600e6) AS avg_hours_to_play
FROM journeys f
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2
