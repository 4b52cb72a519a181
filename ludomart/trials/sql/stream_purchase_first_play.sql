-- Each purchase with its buyer's sessions of the game within a day.
SELECT p.id, p.user_id, p.game_id, p.purchased_at, count(s.id) AS session_count, min(s.started_at) AS first_played_at
FROM purchases p
LEFT JOIN game_sessions s ON s.user_id = p.user_id AND s.game_id = p.game_id
    AND s.started_at BETWEEN p.purchased_at AND p.purchased_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4
