-- The purchases of games that run on windows.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT f.id, (purchased_at AT TIME ZONE 'UTC')::DATE AS purchase_date, game_id,
    g.title AS game_title, price_paid, currency
FROM latest_purchases f JOIN games g ON g.id = f.game_id
WHERE list_contains(g.platform, 'windows')
