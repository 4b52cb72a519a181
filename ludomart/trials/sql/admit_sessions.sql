-- The decision on every offered session.
WITH requests AS (
    SELECT DISTINCT * FROM insert_requests WHERE target = 'game_sessions'
),
typed AS (
    SELECT request_id, lower(user_id) AS user_id, lower(game_id) AS game_id, ended_at IS NOT NULL AS closed,
        if(event_at IS NULL, received_at, CASE WHEN event_at NOT LIKE '0000%' AND regexp_full_match(
            event_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(event_at || if(length(event_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END) AS started_at,
        CASE WHEN ended_at NOT LIKE '0000%' AND regexp_full_match(
            ended_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(ended_at || if(length(ended_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END AS ended_at
    FROM requests
),
decided AS (
    SELECT *, try_cast((epoch_us(ended_at) - epoch_us(started_at) + 30000000) // 60000000 AS INT) AS duration_min,
        CASE
        WHEN user_id IS NULL OR game_id IS NULL THEN 'missing'
        WHEN started_at IS NULL OR (closed AND NOT coalesce(ended_at > started_at, false)) THEN 'invalid'
        WHEN user_id NOT IN (SELECT id FROM users) OR game_id NOT IN (SELECT id FROM games) THEN 'orphan'
        ELSE 'accepted' END AS status
    FROM typed
)
SELECT request_id, status,
    CASE WHEN status = 'accepted' THEN user_id END AS user_id,
    CASE WHEN status = 'accepted' THEN game_id END AS game_id,
    CASE WHEN status = 'accepted' THEN started_at END AS started_at,
    CASE WHEN status = 'accepted' THEN ended_at END AS ended_at,
    CASE WHEN status = 'accepted' THEN duration_min END AS duration_min
FROM decided
