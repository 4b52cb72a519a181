-- The developers as raw holds them after a load.
SELECT id, name, coalesce(country, '') AS country, coalesce(founded_at, DATE '1970-01-01') AS founded_at,
    TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
FROM developers
