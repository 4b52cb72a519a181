-- Daily revenue per currency without holes.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
daily AS (
    SELECT currency, (purchased_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(price_paid) AS amount
    FROM latest_purchases GROUP BY 1, 2
),
calendar AS (
    SELECT currency, purchase_date
    FROM (SELECT DISTINCT currency FROM daily),
        (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_date FROM daily)
)
SELECT c.currency, purchase_date, coalesce(sum(n) FILTER (day = purchase_date), 0)::BIGINT AS purchase_count,
    coalesce(sum(amount) FILTER (day = purchase_date), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(amount) FILTER (day > purchase_date - 7), 0)::DECIMAL(18, 2) AS revenue_7d,
    coalesce(sum(amount) FILTER (day >= date_trunc('month', purchase_date)), 0)::DECIMAL(18, 2) AS revenue_month_to_date
FROM calendar c LEFT JOIN daily d ON d.currency = c.currency AND day BETWEEN purchase_date - 31 AND purchase_date
GROUP BY 1, 2
