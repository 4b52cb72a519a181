-- Monthly and running mean rating by genre and country.
WITH latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
rated AS (
    SELECT coalesce(ge.name, '') AS genre_name, coalesce(u.country, '') AS user_country,
        strftime(f.created_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, rating, is_positive,
        avg(rating) OVER (PARTITION BY genre_name, user_country ORDER BY year_month) AS to_date
    FROM latest_reviews f
    LEFT JOIN latest_users u ON u.id = f.user_id
    LEFT JOIN games g ON g.id = f.game_id
    LEFT JOIN genres ge ON ge.id = g.genre_id
)
SELECT genre_name, user_country, year_month,
    count(*) AS review_count, avg(rating) AS avg_rating, avg((is_positive = 1)::INT) AS positive_share,
    max(to_date) AS avg_rating_to_date
FROM rated
GROUP BY 1, 2, 3
