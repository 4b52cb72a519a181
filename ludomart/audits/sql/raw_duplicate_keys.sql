-- Natural keys that several raw ids hold.
WITH latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
holders AS (
    SELECT 'users' AS table_name, username AS key_value, id, registered_at AS event_at FROM latest_users
    UNION ALL
    SELECT 'purchases', user_id || '|' || game_id, id, purchased_at FROM latest_purchases
    UNION ALL
    SELECT 'reviews', user_id || '|' || game_id, id, created_at FROM latest_reviews
)
SELECT table_name, key_value, count(*) AS id_count, first(id ORDER BY event_at DESC, id) AS newest_id
FROM holders
GROUP BY 1, 2
HAVING count(*) > 1
