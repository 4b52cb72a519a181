-- Families of games linked to the game with the most similar buyers.
WITH RECURSIVE owned AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS buyers FROM (SELECT DISTINCT user_id, game_id FROM purchases)
),
pairs AS (
    SELECT a.game_id, b.game_id AS other_game_id, a.buyers, b.buyers AS other_buyers, count(*) AS common_buyers
    FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.game_id <> b.game_id
    WHERE a.buyers >= 2 AND b.buyers >= 2
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
),
nearest AS (
    SELECT game_id, first(
        other_game_id ORDER BY common_buyers / (buyers + other_buyers - common_buyers) DESC, other_game_id
    ) AS nearest_game_id
    FROM pairs GROUP BY 1
),
links AS (
    SELECT game_id AS a, nearest_game_id AS b FROM nearest
    UNION
    SELECT nearest_game_id, game_id FROM nearest
),
reached AS (
    SELECT game_id, game_id AS relative FROM owned
    UNION
    SELECT game_id, b FROM reached JOIN links ON a = relative
)
SELECT game_id, nearest_game_id, min(relative) AS family_id, count(*) AS family_size
FROM reached LEFT JOIN nearest USING (game_id)
GROUP BY 1, 2
