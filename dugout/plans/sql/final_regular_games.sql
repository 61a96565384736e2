-- Finished regular-season games.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn
    FROM schedule) WHERE rn = 1
)
SELECT game_id, game_date, home_name, away_name, home_score, away_score FROM latest
WHERE game_type = 'R' AND status = 'Final'
