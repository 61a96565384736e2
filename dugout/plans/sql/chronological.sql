-- Position of each game in its team's date order.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
)
SELECT team, game_id, game_date, row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) AS game_no FROM log
