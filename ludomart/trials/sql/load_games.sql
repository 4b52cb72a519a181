-- The catalog as raw holds it after a load.
SELECT id, title, developer_id, genre_id, price, platform, is_active::TINYINT AS is_active, updated_at,
    TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
FROM games
