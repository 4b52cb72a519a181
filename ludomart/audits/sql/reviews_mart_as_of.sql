-- The review mart as raw knew it on 1 October 2025.
WITH latest_reviews AS (
    SELECT * FROM raw_reviews WHERE _loaded_at <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users WHERE _loaded_at <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT f.id, (f.created_at AT TIME ZONE 'UTC')::DATE AS review_date, game_id, coalesce(ge.name, '') AS genre_name,
    user_id, coalesce(u.country, '') AS user_country, rating, is_positive, f._loaded_at
FROM latest_reviews f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
