-- Raw's latest reviews after the next run.
WITH loaded AS (
    SELECT * FROM (
        SELECT * FROM raw_reviews
        UNION ALL BY NAME
        SELECT id, user_id, game_id, rating, is_positive::TINYINT AS is_positive, created_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM reviews WHERE created_at >= TIMESTAMPTZ '2025-12-29 03:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT * FROM loaded
