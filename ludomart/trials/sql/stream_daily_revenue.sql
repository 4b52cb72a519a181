-- Revenue per day, genre and currency once every version has arrived.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT (purchased_at AT TIME ZONE 'UTC')::DATE AS purchase_date, coalesce(ge.name, '') AS genre_name, currency,
    count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue
FROM latest_purchases f
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
GROUP BY 1, 2, 3
