-- How many source rows break each rule. Each table gives one row with a column per rule, then unpivoted.
WITH counts AS (
    SELECT 'genres' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|name|slug)$')) AS "\1_required",
        count(*) FILTER (id IN (SELECT id FROM genres GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(*) FILTER (name IN (SELECT name FROM genres GROUP BY 1 HAVING count(*) > 1)) AS name_unique,
        count(*) FILTER (slug IN (SELECT slug FROM genres GROUP BY 1 HAVING count(*) > 1)) AS slug_unique
    FROM genres
    UNION ALL BY NAME
    SELECT 'developers' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|name)$')) AS "\1_required",
        count(*) FILTER (id IN (SELECT id FROM developers GROUP BY 1 HAVING count(*) > 1)) AS id_unique
    FROM developers
    UNION ALL BY NAME
    SELECT 'games' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|title|developer_id|genre_id|price|platform|is_active|created_at|updated_at)$'))
            AS "\1_required",
        count(*) FILTER (id IN (SELECT id FROM games GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(developer_id) - count(*) FILTER (developer_id IN (SELECT id FROM developers)) AS developer_exists,
        count(genre_id) - count(*) FILTER (genre_id IN (SELECT id FROM genres)) AS genre_exists
    FROM games
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|username|email|balance|registered_at)$')) AS "\1_required",
        count(*) FILTER (id IN (SELECT id FROM users GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(*) FILTER (username IN (SELECT username FROM users GROUP BY 1 HAVING count(*) > 1)) AS username_unique,
        count(*) FILTER (email IN (SELECT email FROM users GROUP BY 1 HAVING count(*) > 1)) AS email_unique
    FROM users
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|user_id|game_id|price_paid|discount_pct|currency|purchased_at)$'))
            AS "\1_required",
        count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100) AS discount_range,
        count(*) FILTER (id IN (SELECT id FROM purchases GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(*) FILTER (holders > 1) AS pair_unique,
        count(user_id) - count(*) FILTER (user_id IN (SELECT id FROM users)) AS user_exists,
        count(game_id) - count(*) FILTER (game_id IN (SELECT id FROM games)) AS game_exists
    FROM (SELECT *, count(user_id || game_id) OVER (PARTITION BY user_id, game_id) AS holders FROM purchases)
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|user_id|game_id|rating|is_positive|created_at)$')) AS "\1_required",
        count(*) FILTER (rating NOT BETWEEN 1 AND 10) AS rating_range,
        count(*) FILTER (id IN (SELECT id FROM reviews GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(*) FILTER (holders > 1) AS pair_unique,
        count(user_id) - count(*) FILTER (user_id IN (SELECT id FROM users)) AS user_exists,
        count(game_id) - count(*) FILTER (game_id IN (SELECT id FROM games)) AS game_exists
    FROM (SELECT *, count(user_id || game_id) OVER (PARTITION BY user_id, game_id) AS holders FROM reviews)
    UNION ALL BY NAME
    SELECT 'game_sessions' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(id|user_id|game_id|started_at)$')) AS "\1_required",
        count(*) FILTER (ended_at <= started_at) AS end_after_start,
        count(*) FILTER (id IN (SELECT id FROM game_sessions GROUP BY 1 HAVING count(*) > 1)) AS id_unique,
        count(user_id) - count(*) FILTER (user_id IN (SELECT id FROM users)) AS user_exists,
        count(game_id) - count(*) FILTER (game_id IN (SELECT id FROM games)) AS game_exists
    FROM game_sessions
)
SELECT table_name, rule, rows_checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule VALUE violations)
