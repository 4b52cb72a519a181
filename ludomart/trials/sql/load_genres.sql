-- Raw's genres after the next run.
SELECT id, name, slug, TIMESTAMPTZ '2026-01-05 03:00:00+00' AS _loaded_at
FROM genres
