-- The latest row of every session, and how many others it had.
SELECT *, count(*) OVER (PARTITION BY id) - 1 AS dropped_rows
FROM raw_game_sessions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
