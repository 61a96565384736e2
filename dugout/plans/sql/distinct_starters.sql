-- Each team's starters in order of first appearance, with their starts.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
), pairs AS (
  SELECT team, spID, min((game_date, game_id)) AS f, count(*) AS starts FROM log WHERE spID IS NOT NULL GROUP BY team, spID
)
SELECT team, spID, f[1] AS first_date, f[2] AS first_game_id, starts,
  row_number() OVER (PARTITION BY team ORDER BY f)::INT AS appearance
FROM pairs
