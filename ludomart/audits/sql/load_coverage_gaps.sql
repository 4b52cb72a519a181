-- The times that no run covered, and the facts in them.
WITH runs AS (
    SELECT _loaded_at FROM raw_purchases
    UNION
    SELECT _loaded_at FROM raw_reviews
    UNION
    SELECT _loaded_at FROM raw_game_sessions
),
gaps AS (
    SELECT _loaded_at AS gap_start, lead(_loaded_at) OVER (ORDER BY _loaded_at) - INTERVAL 168 HOURS AS gap_end
    FROM runs QUALIFY gap_end > gap_start
)
SELECT 'purchases' AS table_name, gap_start, gap_end, count(id) AS source_rows,
    count(id) FILTER (id NOT IN (SELECT id FROM raw_purchases)) AS lost_rows
FROM gaps LEFT JOIN purchases ON purchased_at > gap_start AND purchased_at < gap_end
GROUP BY gap_start, gap_end
UNION ALL
SELECT 'reviews' AS table_name, gap_start, gap_end, count(id) AS source_rows,
    count(id) FILTER (id NOT IN (SELECT id FROM raw_reviews)) AS lost_rows
FROM gaps LEFT JOIN reviews ON created_at > gap_start AND created_at < gap_end
GROUP BY gap_start, gap_end
UNION ALL
SELECT 'game_sessions' AS table_name, gap_start, gap_end, count(id) AS source_rows,
    count(id) FILTER (id NOT IN (SELECT id FROM raw_game_sessions)) AS lost_rows
FROM gaps LEFT JOIN game_sessions ON started_at > gap_start AND started_at < gap_end
GROUP BY gap_start, gap_end
