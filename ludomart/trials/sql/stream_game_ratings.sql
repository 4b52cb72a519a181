-- Each game's rating at one vote per user, once every version has arrived.
WITH votes AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY user_id, game_id ORDER BY created_at DESC, _loaded_at DESC, id) = 1
)
SELECT game_id, count(*) AS voters, avg(rating) AS avg_rating,
    count(*) FILTER (is_positive = 1) AS positive_votes, max(created_at) AS last_review_at
FROM votes
GROUP BY 1
