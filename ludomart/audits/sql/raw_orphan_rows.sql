-- Raw facts without their user or game.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_sessions AS (
    SELECT * FROM raw_game_sessions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
facts AS (
    SELECT 'purchases' AS table_name, id, user_id, game_id FROM latest_purchases
    UNION ALL
    SELECT 'reviews' AS table_name, id, user_id, game_id FROM latest_reviews
    UNION ALL
    SELECT 'game_sessions' AS table_name, id, user_id, game_id FROM latest_sessions
)
SELECT table_name, id, 'user' AS parent, user_id AS parent_id, user_id IN (SELECT id FROM users) AS heals_next_run
FROM facts WHERE user_id NOT IN (SELECT id FROM raw_users)
UNION ALL
SELECT table_name, id, 'game', game_id, false FROM facts WHERE game_id NOT IN (SELECT id FROM games)
