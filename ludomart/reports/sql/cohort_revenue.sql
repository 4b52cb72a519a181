-- What each month's new users spend in later months.
WITH members AS (
    SELECT id, strftime(registered_at AT TIME ZONE 'UTC', '%Y-%m') AS cohort,
        (registered_at AT TIME ZONE 'UTC')::DATE AS registered_on, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM users
),
spent AS (
    SELECT cohort, currency,
        date_diff('month', registered_on, (purchased_at AT TIME ZONE 'UTC')::DATE)::INT AS month_offset,
        cohort_size, count(DISTINCT user_id) AS buyers, sum(price_paid)::DECIMAL(18, 2) AS revenue
    FROM purchases JOIN members ON members.id = user_id
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY cohort, currency ORDER BY month_offset))::DECIMAL(18, 2) AS cumulative_revenue
FROM spent
