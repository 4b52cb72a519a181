-- Monthly sales per developer name and currency.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
monthly AS (
    SELECT coalesce(d.name, '') AS developer_name, currency,
        date_trunc('month', purchased_at AT TIME ZONE 'UTC') AS month,
        count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue
    FROM latest_purchases f
    LEFT JOIN games g ON g.id = f.game_id
    LEFT JOIN developers d ON d.id = g.developer_id
    GROUP BY 1, 2, 3
)
SELECT m.developer_name, m.currency, strftime(m.month, '%Y-%m') AS year_month, m.purchase_count, m.revenue,
    m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.currency, m.month), 0)::DOUBLE AS month_share,
    coalesce(p.revenue, 0)::DECIMAL(18, 2) AS previous_revenue
FROM monthly m
LEFT JOIN monthly p
    ON p.developer_name = m.developer_name AND p.currency = m.currency AND p.month + INTERVAL 1 MONTH = m.month
