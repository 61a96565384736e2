-- Five-game trailing means of runs allowed and pitching statistics per team.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
)
SELECT team, game_id, game_date,
  CASE WHEN count(runs_p) OVER w = 5 THEN avg(runs_p) OVER w END AS runs_p,
  CASE WHEN count(s01_p) OVER w = 5 THEN avg(s01_p) OVER w END AS s01_p,
  CASE WHEN count(s02_p) OVER w = 5 THEN avg(s02_p) OVER w END AS s02_p,
  CASE WHEN count(s03_p) OVER w = 5 THEN avg(s03_p) OVER w END AS s03_p,
  CASE WHEN count(s04_p) OVER w = 5 THEN avg(s04_p) OVER w END AS s04_p,
  CASE WHEN count(s05_p) OVER w = 5 THEN avg(s05_p) OVER w END AS s05_p,
  CASE WHEN count(s06_p) OVER w = 5 THEN avg(s06_p) OVER w END AS s06_p,
  CASE WHEN count(s07_p) OVER w = 5 THEN avg(s07_p) OVER w END AS s07_p,
  CASE WHEN count(s08_p) OVER w = 5 THEN avg(s08_p) OVER w END AS s08_p,
  CASE WHEN count(s09_p) OVER w = 5 THEN avg(s09_p) OVER w END AS s09_p,
  CASE WHEN count(s10_p) OVER w = 5 THEN avg(s10_p) OVER w END AS s10_p,
  CASE WHEN count(s11_p) OVER w = 5 THEN avg(s11_p) OVER w END AS s11_p,
  CASE WHEN count(s12_p) OVER w = 5 THEN avg(s12_p) OVER w END AS s12_p,
  CASE WHEN count(s13_p) OVER w = 5 THEN avg(s13_p) OVER w END AS s13_p,
  CASE WHEN count(s14_p) OVER w = 5 THEN avg(s14_p) OVER w END AS s14_p,
  CASE WHEN count(s15_p) OVER w = 5 THEN avg(s15_p) OVER w END AS s15_p,
  CASE WHEN count(s16_p) OVER w = 5 THEN avg(s16_p) OVER w END AS s16_p
FROM log
WINDOW w AS (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
