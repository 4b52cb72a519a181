-- Each buyer's quintiles for recency, frequency and spend.
WITH buyers AS (
    SELECT user_id, currency, max(purchased_at) AS last_purchase_at,
        count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue
    FROM purchases GROUP BY 1, 2
)
SELECT *,
    (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY last_purchase_at) - 1)
        // count(*) OVER (PARTITION BY currency))::INT AS recency_score,
    (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY purchase_count) - 1)
        // count(*) OVER (PARTITION BY currency))::INT AS frequency_score,
    (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY revenue) - 1)
        // count(*) OVER (PARTITION BY currency))::INT AS spend_score
FROM buyers
