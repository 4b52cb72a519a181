-- Sales by country and genre, with subtotals.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
sales AS (
    SELECT currency, coalesce(u.country, '') AS user_country, coalesce(ge.name, '') AS genre_name, user_id, price_paid
    FROM latest_purchases f
    LEFT JOIN latest_users u ON u.id = f.user_id
    LEFT JOIN games g ON g.id = f.game_id
    LEFT JOIN genres ge ON ge.id = g.genre_id
),
levels AS (
    SELECT 'detail' AS level, * FROM sales
    UNION ALL
    SELECT 'country', * REPLACE ('*' AS genre_name) FROM sales
    UNION ALL
    SELECT 'genre', * REPLACE ('*' AS user_country) FROM sales
    UNION ALL
    SELECT 'total', * REPLACE ('*' AS user_country, '*' AS genre_name) FROM sales
)
SELECT currency, level, user_country, genre_name, count(*) AS purchase_count, count(DISTINCT user_id) AS buyers,
    sum(price_paid)::DECIMAL(18, 2) AS revenue
FROM levels
GROUP BY 1, 2, 3, 4
