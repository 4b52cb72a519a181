-- The bridge from raw's revenue to the source's.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
sales AS (
    SELECT purchased_at, currency, price_paid, 1 AS side, id IN (SELECT id FROM latest_purchases) AS in_both
    FROM purchases
    UNION ALL
    SELECT purchased_at, currency, price_paid, -1, id IN (SELECT id FROM purchases) FROM latest_purchases
)
SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, currency,
    coalesce(sum(price_paid) FILTER (side = 1), 0)::DECIMAL(18, 2) AS source_revenue,
    coalesce(sum(price_paid) FILTER (side = -1), 0)::DECIMAL(18, 2) AS raw_revenue,
    coalesce(sum(price_paid) FILTER (side = 1 AND NOT in_both), 0)::DECIMAL(18, 2) AS missing,
    coalesce(sum(price_paid) FILTER (side = -1 AND NOT in_both), 0)::DECIMAL(18, 2) AS deleted,
    coalesce(sum(side * price_paid) FILTER (in_both), 0)::DECIMAL(18, 2) AS corrections
FROM sales
GROUP BY 1, 2
