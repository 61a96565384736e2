-- Every team's game log, latest load per team and game.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
)
SELECT * FROM log
