-- Monthly sales of the games on each platform.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
sales AS (
    SELECT purchased_at, currency, price_paid, coalesce(list_distinct(g.platform), []) AS platforms
    FROM latest_purchases f LEFT JOIN games g ON g.id = f.game_id
),
listed AS (
    SELECT *, unnest(if(len(platforms) = 0, [''], platforms)) AS platform FROM sales
)
SELECT platform, strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, currency,
    count(*) AS purchase_count, sum(price_paid)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(price_paid) FILTER (len(platforms) = 1), 0)::DECIMAL(18, 2) AS exclusive_revenue
FROM listed
GROUP BY 1, 2, 3
