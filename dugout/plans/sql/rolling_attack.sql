-- Five-game trailing means of runs and batting statistics per team.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
)
SELECT team, game_id, game_date,
  CASE WHEN count(runs) OVER w = 5 THEN avg(runs) OVER w END AS runs,
  CASE WHEN count(b01) OVER w = 5 THEN avg(b01) OVER w END AS b01,
  CASE WHEN count(b02) OVER w = 5 THEN avg(b02) OVER w END AS b02,
  CASE WHEN count(b03) OVER w = 5 THEN avg(b03) OVER w END AS b03,
  CASE WHEN count(b04) OVER w = 5 THEN avg(b04) OVER w END AS b04,
  CASE WHEN count(b05) OVER w = 5 THEN avg(b05) OVER w END AS b05,
  CASE WHEN count(b06) OVER w = 5 THEN avg(b06) OVER w END AS b06,
  CASE WHEN count(b07) OVER w = 5 THEN avg(b07) OVER w END AS b07,
  CASE WHEN count(b08) OVER w = 5 THEN avg(b08) OVER w END AS b08,
  CASE WHEN count(b09) OVER w = 5 THEN avg(b09) OVER w END AS b09,
  CASE WHEN count(b10) OVER w = 5 THEN avg(b10) OVER w END AS b10,
  CASE WHEN count(b11) OVER w = 5 THEN avg(b11) OVER w END AS b11,
  CASE WHEN count(b12) OVER w = 5 THEN avg(b12) OVER w END AS b12,
  CASE WHEN count(b13) OVER w = 5 THEN avg(b13) OVER w END AS b13,
  CASE WHEN count(b14) OVER w = 5 THEN avg(b14) OVER w END AS b14
FROM log
WINDOW w AS (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
