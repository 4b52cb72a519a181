-- The ten best-selling games of each month and genre.
WITH latest_purchases AS (
    SELECT * FROM raw_purchases
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1
),
sold AS (
    SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, coalesce(ge.name, '') AS genre_name,
        game_id, coalesce(g.title, '') AS game_title, count(*) AS purchase_count
    FROM latest_purchases f
    LEFT JOIN games g ON g.id = f.game_id
    LEFT JOIN genres ge ON ge.id = g.genre_id
    GROUP BY 1, 2, 3, 4
)
SELECT year_month, genre_name,
    (row_number() OVER (PARTITION BY year_month, genre_name ORDER BY purchase_count DESC, game_id))::INT AS position,
    game_id, game_title, purchase_count
FROM sold
QUALIFY position <= 10
