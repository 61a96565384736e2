-- The starters of each team's next five games if its last five go on in order.
WITH log AS (
  SELECT team, game_id, game_date, spID FROM box_score
  QUALIFY row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) AS game_no, count(*) OVER (PARTITION BY team) AS games FROM log
)
SELECT team, CAST(game_no - games + 5 AS INTEGER) AS turn, spID, game_id AS last_game_id, game_date AS last_date
FROM numbered WHERE games >= 5 AND game_no > games - 5
