-- Ratings per game.
WITH latest_reviews AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT game_id, coalesce(g.title, '') AS game_title, coalesce(ge.name, '') AS genre_name,
    count(*) AS review_count, avg(rating) AS avg_rating, avg((is_positive = 1)::INT) AS positive_share,
    [
        count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5), count(*) FILTER (rating = 6),
        count(*) FILTER (rating = 7), count(*) FILTER (rating = 8), count(*) FILTER (rating = 9),
        count(*) FILTER (rating = 10)
    ] AS rating_counts
FROM latest_reviews f
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2, 3
