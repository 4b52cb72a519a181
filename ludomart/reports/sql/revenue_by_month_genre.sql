-- Sales by month, genre and currency.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, coalesce(ge.name, '') AS genre_name, currency,
    count(*) AS purchase_count, count(DISTINCT user_id) AS buyers, sum(price_paid)::DECIMAL(18, 2) AS revenue,
    avg(discount_pct) AS avg_discount_pct
FROM latest_purchases f
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2, 3
