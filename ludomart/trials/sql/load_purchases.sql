-- Raw's latest purchases after the next run.
WITH loaded AS (
    SELECT * FROM (
        SELECT * FROM raw_purchases
        UNION ALL BY NAME
        SELECT id, user_id, game_id, price_paid, discount_pct, currency, purchased_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM purchases WHERE purchased_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT * FROM loaded
