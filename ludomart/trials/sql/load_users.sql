-- Raw's latest users after the next run.
WITH loaded AS (
    SELECT * FROM (
        SELECT * FROM raw_users
        UNION ALL BY NAME
        SELECT id, username, coalesce(country, '') AS country, registered_at,
            TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
        FROM users
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
)
SELECT * FROM loaded
