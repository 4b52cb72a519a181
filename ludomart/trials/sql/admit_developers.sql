-- The decision on every offered developer.
WITH decided AS (
    SELECT DISTINCT request_id, name, country,
        CASE WHEN founded_at NOT LIKE '0000%' AND regexp_full_match(founded_at, '\d{4}-\d\d-\d\d')
            THEN try_cast(founded_at AS DATE) END AS founded,
        CASE WHEN name IS NULL THEN 'missing'
            WHEN length(country) > 2 OR founded_at IS NOT NULL AND founded IS NULL THEN 'invalid'
            ELSE 'accepted' END AS status
    FROM catalog_requests WHERE target = 'developers'
)
SELECT request_id, status,
    CASE WHEN status = 'accepted' THEN name END AS name,
    CASE WHEN status = 'accepted' THEN country END AS country,
    CASE WHEN status = 'accepted' THEN founded END AS founded_at
FROM decided
