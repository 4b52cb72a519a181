-- For each game, the five games that most of its buyers also own.
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS buyers FROM (SELECT DISTINCT user_id, game_id FROM purchases)
),
pairs AS (
    SELECT a.game_id, b.game_id AS other_game_id, a.buyers, b.buyers AS other_buyers, count(*) AS common_buyers
    FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.game_id <> b.game_id
    WHERE a.buyers >= 2 AND b.buyers >= 2
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY common_buyers DESC, other_game_id))::INT AS position,
    other_game_id, common_buyers,
    common_buyers * (SELECT count(DISTINCT user_id) FROM purchases) / (buyers * other_buyers) AS lift
FROM pairs
QUALIFY position <= 5
