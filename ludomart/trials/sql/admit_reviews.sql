-- The decision on every offered review.
WITH requests AS (
    SELECT DISTINCT * FROM insert_requests WHERE target = 'reviews'
),
typed AS (
    SELECT request_id, lower(user_id) AS user_id, lower(game_id) AS game_id, body,
        user_id IS NULL OR game_id IS NULL OR rating IS NULL AS incomplete,
        CASE WHEN regexp_full_match(rating, '-?[0-9]+') THEN try_cast(rating AS SMALLINT) END AS rating,
        CASE WHEN is_positive IS NULL OR lower(is_positive) IN ('true', 't') THEN true
            WHEN lower(is_positive) IN ('false', 'f') THEN false END AS is_positive,
        if(event_at IS NULL, received_at, CASE WHEN event_at NOT LIKE '0000%' AND regexp_full_match(
            event_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(event_at || if(length(event_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END) AS created_at
    FROM requests
),
checked AS (
    SELECT *, CASE
        WHEN incomplete THEN 'missing'
        WHEN coalesce(rating, 0) NOT BETWEEN 1 AND 10 OR is_positive IS NULL OR created_at IS NULL THEN 'invalid'
        WHEN user_id NOT IN (SELECT id FROM users) OR game_id NOT IN (SELECT id FROM games) THEN 'orphan'
        END AS refusal
    FROM typed
),
decided AS (
    SELECT *, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN EXISTS (SELECT 1 FROM reviews s WHERE s.user_id = c.user_id AND s.game_id = c.game_id)
            OR row_number() OVER (PARTITION BY refusal, user_id, game_id ORDER BY request_id) > 1 THEN 'duplicate'
        ELSE 'accepted' END AS status
    FROM checked c
)
SELECT request_id, status,
    CASE WHEN status = 'accepted' THEN user_id END AS user_id,
    CASE WHEN status = 'accepted' THEN game_id END AS game_id,
    CASE WHEN status = 'accepted' THEN rating END AS rating,
    CASE WHEN status = 'accepted' THEN body END AS body,
    CASE WHEN status = 'accepted' THEN is_positive END AS is_positive,
    CASE WHEN status = 'accepted' THEN created_at END AS created_at
FROM decided
