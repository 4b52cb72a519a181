-- Each user's periods with one country.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _loaded_at)
        - row_number() OVER (PARTITION BY id, country ORDER BY _loaded_at) AS stretch
    FROM (SELECT DISTINCT id, _loaded_at, country FROM raw_users)
),
periods AS (
    SELECT id, min(_loaded_at) AS valid_from, country, count(*) AS snapshots
    FROM numbered GROUP BY id, country, stretch
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, country, snapshots
FROM periods
