-- The decision on every offered purchase.
WITH requests AS (
    SELECT DISTINCT * FROM insert_requests WHERE target = 'purchases'
),
typed AS (
    SELECT request_id, lower(user_id) AS user_id, lower(game_id) AS game_id,
        user_id IS NULL OR game_id IS NULL OR price_paid IS NULL AS incomplete,
        CASE WHEN regexp_full_match(price_paid, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(round(try_cast(price_paid AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) END AS price_paid,
        if(discount_pct IS NULL, 0::SMALLINT,
            CASE WHEN regexp_full_match(discount_pct, '-?[0-9]+') THEN try_cast(discount_pct AS SMALLINT) END
        ) AS discount_pct,
        coalesce(currency, 'USD') AS currency,
        if(event_at IS NULL, received_at, CASE WHEN event_at NOT LIKE '0000%' AND regexp_full_match(
            event_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}([+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(event_at || if(length(event_at) = 19, '+00:00', '') AS TIMESTAMPTZ) END) AS purchased_at
    FROM requests
),
checked AS (
    SELECT *, CASE
        WHEN incomplete THEN 'missing'
        WHEN price_paid IS NULL OR purchased_at IS NULL OR length(currency) > 3
            OR coalesce(discount_pct, -1) NOT BETWEEN 0 AND 100 THEN 'invalid'
        WHEN user_id NOT IN (SELECT id FROM users) OR game_id NOT IN (SELECT id FROM games) THEN 'orphan'
        END AS refusal
    FROM typed
),
decided AS (
    SELECT *, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN EXISTS (SELECT 1 FROM purchases s WHERE s.user_id = c.user_id AND s.game_id = c.game_id)
            OR row_number() OVER (PARTITION BY refusal, user_id, game_id ORDER BY request_id) > 1 THEN 'duplicate'
        ELSE 'accepted' END AS status
    FROM checked c
)
SELECT request_id, status,
    CASE WHEN status = 'accepted' THEN user_id END AS user_id,
    CASE WHEN status = 'accepted' THEN game_id END AS game_id,
    CASE WHEN status = 'accepted' THEN price_paid END AS price_paid,
    CASE WHEN status = 'accepted' THEN discount_pct END AS discount_pct,
    CASE WHEN status = 'accepted' THEN currency END AS currency,
    CASE WHEN status = 'accepted' THEN purchased_at END AS purchased_at
FROM decided
