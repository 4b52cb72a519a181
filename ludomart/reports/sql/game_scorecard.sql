-- Sales, ratings and play per catalog game.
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
sold AS (
    SELECT game_id, count(*) AS n, sum(price_paid) FILTER (currency = 'USD') AS usd FROM latest_purchases GROUP BY 1
),
rated AS (
    SELECT game_id, count(*) AS n, avg(rating) AS mean FROM latest_reviews GROUP BY 1
),
played AS (
    SELECT game_id, count(DISTINCT user_id) AS n, sum(duration_min) AS minutes FROM latest_sessions GROUP BY 1
),
unplayed AS (
    SELECT game_id, count(*) AS n
    FROM (SELECT game_id, user_id FROM latest_purchases EXCEPT SELECT game_id, user_id FROM latest_sessions)
    GROUP BY 1
)
SELECT g.id AS game_id, g.title AS game_title, coalesce(ge.name, '') AS genre_name,
    coalesce(d.name, '') AS developer_name, coalesce(sold.n, 0) AS purchase_count,
    coalesce(usd, 0)::DECIMAL(18, 2) AS usd_revenue, coalesce(rated.n, 0) AS review_count, mean AS avg_rating,
    coalesce(played.n, 0) AS players, coalesce(minutes, 0)::BIGINT AS minutes,
    coalesce(unplayed.n, 0) AS unplayed_buyers
FROM games g
LEFT JOIN genres ge ON ge.id = g.genre_id
LEFT JOIN developers d ON d.id = g.developer_id
LEFT JOIN sold ON sold.game_id = g.id
LEFT JOIN rated ON rated.game_id = g.id
LEFT JOIN played ON played.game_id = g.id
LEFT JOIN unplayed ON unplayed.game_id = g.id
