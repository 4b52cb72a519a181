-- Sales and first purchases per discount level.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
marked AS (
    SELECT *, purchased_at = min(purchased_at) OVER (PARTITION BY user_id) AS is_first FROM latest_purchases
)
SELECT coalesce(ge.name, '') AS genre_name, currency, discount_pct,
    count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue,
    count(*) FILTER (is_first) AS first_purchases
FROM marked f
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2, 3
