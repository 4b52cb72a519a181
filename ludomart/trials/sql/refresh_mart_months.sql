-- The sales mart by month and currency after a window is merged in.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
incoming AS (
    SELECT * FROM purchases WHERE purchased_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
),
touched AS (
    SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month FROM incoming
    UNION
    SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') FROM latest_purchases
    WHERE id IN (SELECT id FROM incoming)
),
merged AS (
    SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, currency, price_paid FROM incoming
    UNION ALL
    SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m'), currency, price_paid
    FROM latest_purchases WHERE id NOT IN (SELECT id FROM incoming)
)
SELECT year_month, currency, count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue,
    year_month IN (SELECT year_month FROM touched) AS rewritten
FROM merged
GROUP BY year_month, currency
