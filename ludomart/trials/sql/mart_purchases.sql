-- The sales mart.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
latest_users AS (
    SELECT * FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT (purchased_at AT TIME ZONE 'UTC')::DATE AS purchase_date,
    strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    user_id, coalesce(u.country, '') AS user_country, game_id, coalesce(g.title, '') AS game_title,
    coalesce(ge.name, '') AS genre_name, coalesce(d.name, '') AS developer_name, coalesce(g.platform, []) AS platform,
    price_paid, discount_pct, currency, TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _updated_at, f.id
FROM latest_purchases f
LEFT JOIN latest_users u ON u.id = f.user_id
LEFT JOIN games g ON g.id = f.game_id
LEFT JOIN genres ge ON ge.id = g.genre_id
LEFT JOIN developers d ON d.id = g.developer_id
