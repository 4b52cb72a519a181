-- Each review with its author's purchase and play before it.
SELECT r.id, r.user_id, r.game_id, r.rating,
    EXISTS (SELECT 1 FROM purchases p
        WHERE p.user_id = r.user_id AND p.game_id = r.game_id AND purchased_at <= r.created_at) AS bought_before,
    count(s.id) AS sessions_before, coalesce(sum(duration_min), 0)::BIGINT AS minutes_before,
    max(ended_at) AS last_played_at
FROM reviews r
LEFT JOIN game_sessions s ON s.user_id = r.user_id AND s.game_id = r.game_id AND ended_at <= r.created_at
GROUP BY r.id, r.user_id, r.game_id, r.rating, r.created_at
