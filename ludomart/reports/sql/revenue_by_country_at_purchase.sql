-- Monthly sales by the country that the buyer had at the time.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
credited AS (
    SELECT p.id, purchased_at, currency, price_paid, arg_max(u.country, u._loaded_at) AS country_now,
        coalesce(arg_max(u.country, u._loaded_at) FILTER (u._loaded_at <= purchased_at),
            arg_min(u.country, u._loaded_at), '') AS country
    FROM latest_purchases p LEFT JOIN raw_users u ON u.id = p.user_id
    GROUP BY 1, 2, 3, 4
)
SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, country, currency,
    count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue,
    count(*) FILTER (country <> country_now) AS moved_count
FROM credited
GROUP BY 1, 2, 3
