-- Date of each team's following game.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
)
SELECT team, game_id, game_date, lead(game_date) OVER (PARTITION BY team ORDER BY game_date, game_id) AS next_date FROM log
