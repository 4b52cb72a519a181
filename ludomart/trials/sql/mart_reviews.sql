-- The review mart.
WITH latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT (f.created_at AT TIME ZONE 'UTC')::DATE AS review_date, game_id, coalesce(g.title, '') AS game_title,
    coalesce(ge.name, '') AS genre_name, user_id, coalesce(u.country, '') AS user_country, rating, is_positive,
    TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _updated_at, f.id
FROM latest_reviews f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
