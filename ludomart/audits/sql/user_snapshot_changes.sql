-- The differences between consecutive user snapshots.
WITH versions AS (
    SELECT DISTINCT _loaded_at, id, username, country FROM raw_users
),
steps AS (
    SELECT lag(_loaded_at) OVER (ORDER BY _loaded_at) AS earlier, _loaded_at AS loaded_at
    FROM (SELECT DISTINCT _loaded_at FROM raw_users) QUALIFY earlier IS NOT NULL
),
old_side AS (
    SELECT loaded_at, id, username, country FROM steps JOIN versions ON _loaded_at = earlier
),
new_side AS (
    SELECT loaded_at, id, username, country FROM steps JOIN versions ON _loaded_at = loaded_at
)
SELECT loaded_at, id,
    CASE WHEN o.username IS NULL THEN 'added' WHEN n.username IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.username AS old_username, n.username AS new_username, o.country AS old_country, n.country AS new_country
FROM old_side o FULL JOIN new_side n USING (loaded_at, id)
WHERE o.username IS DISTINCT FROM n.username OR o.country IS DISTINCT FROM n.country
