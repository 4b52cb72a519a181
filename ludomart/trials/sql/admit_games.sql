-- The decision on every offered game.
WITH typed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(round(try_cast(price AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) END AS amount,
        CASE WHEN release_date NOT LIKE '0000%' AND regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(release_date AS DATE) END AS released,
        CASE WHEN is_active IS NULL OR lower(is_active) IN ('t', 'true') THEN true
            WHEN lower(is_active) IN ('f', 'false') THEN false END AS active,
        if(created_at IS NULL, received_at, CASE WHEN created_at NOT LIKE '0000%' AND regexp_full_match(
            created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(created_at || if(length(created_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END) AS created,
        if(updated_at IS NULL, received_at, CASE WHEN updated_at NOT LIKE '0000%' AND regexp_full_match(
            updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(updated_at || if(length(updated_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END) AS updated
    FROM catalog_requests WHERE target = 'games'
),
decided AS (
    SELECT *, CASE
        WHEN title IS NULL OR developer_id IS NULL OR genre_id IS NULL OR price IS NULL THEN 'missing'
        WHEN amount IS NULL OR active IS NULL OR created IS NULL OR updated IS NULL
            OR release_date IS NOT NULL AND released IS NULL THEN 'invalid'
        WHEN lower(developer_id) NOT IN (SELECT id FROM developers) OR genre_id NOT IN (SELECT id FROM genres)
            THEN 'orphan'
        ELSE 'accepted' END AS status
    FROM typed
)
SELECT request_id, status,
    CASE WHEN status = 'accepted' THEN title END AS title,
    CASE WHEN status = 'accepted' THEN lower(developer_id) END AS developer_id,
    CASE WHEN status = 'accepted' THEN genre_id END AS genre_id,
    CASE WHEN status = 'accepted' THEN amount END AS price,
    CASE WHEN status = 'accepted' THEN released END AS release_date,
    CASE WHEN status = 'accepted' THEN coalesce(platform, []) END AS platform,
    CASE WHEN status = 'accepted' THEN active END AS is_active,
    CASE WHEN status = 'accepted' THEN created END AS created_at,
    CASE WHEN status = 'accepted' THEN updated END AS updated_at
FROM decided
