-- Attack features of slate games scaled within each game day and side.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn
    FROM schedule) WHERE rn = 1
), docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw
), codes AS (
  SELECT game_id, home, away FROM (
    SELECT game_id,
      json_extract_string(jp, '$.teamInfo.home.abbreviation') AS home,
      json_extract_string(jp, '$.teamInfo.away.abbreviation') AS away,
      row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS rn
    FROM docs
    WHERE coalesce(json_type(jp) = 'OBJECT' AND json_type(jp, '$.teamInfo') = 'OBJECT', false)) WHERE rn = 1
), slate AS (
  SELECT l.game_id, l.game_date, c.home, c.away FROM latest l JOIN codes c USING (game_id)
  WHERE l.game_type = 'R' AND l.status = 'Final'
), rows AS (
  SELECT s.game_id, s.game_date, 'home' AS side, a.team, a.* EXCLUDE (team, game_id, game_date, spID, runs_y)
  FROM slate s JOIN attack_store a ON a.team = s.home AND a.game_id = s.game_id
  UNION ALL
  SELECT s.game_id, s.game_date, 'away', a.team, a.* EXCLUDE (team, game_id, game_date, spID, runs_y)
  FROM slate s JOIN attack_store a ON a.team = s.away AND a.game_id = s.game_id
)
SELECT game_id, side, team,
  CASE WHEN max(runs_x) OVER g <> min(runs_x) OVER g THEN (runs_x - min(runs_x) OVER g) / (max(runs_x) OVER g - min(runs_x) OVER g) END AS runs_x,
  CASE WHEN max(b01) OVER g <> min(b01) OVER g THEN (b01 - min(b01) OVER g) / (max(b01) OVER g - min(b01) OVER g) END AS b01,
  CASE WHEN max(b02) OVER g <> min(b02) OVER g THEN (b02 - min(b02) OVER g) / (max(b02) OVER g - min(b02) OVER g) END AS b02,
  CASE WHEN max(b03) OVER g <> min(b03) OVER g THEN (b03 - min(b03) OVER g) / (max(b03) OVER g - min(b03) OVER g) END AS b03,
  CASE WHEN max(b04) OVER g <> min(b04) OVER g THEN (b04 - min(b04) OVER g) / (max(b04) OVER g - min(b04) OVER g) END AS b04,
  CASE WHEN max(b05) OVER g <> min(b05) OVER g THEN (b05 - min(b05) OVER g) / (max(b05) OVER g - min(b05) OVER g) END AS b05,
  CASE WHEN max(b06) OVER g <> min(b06) OVER g THEN (b06 - min(b06) OVER g) / (max(b06) OVER g - min(b06) OVER g) END AS b06,
  CASE WHEN max(b07) OVER g <> min(b07) OVER g THEN (b07 - min(b07) OVER g) / (max(b07) OVER g - min(b07) OVER g) END AS b07,
  CASE WHEN max(b08) OVER g <> min(b08) OVER g THEN (b08 - min(b08) OVER g) / (max(b08) OVER g - min(b08) OVER g) END AS b08,
  CASE WHEN max(b09) OVER g <> min(b09) OVER g THEN (b09 - min(b09) OVER g) / (max(b09) OVER g - min(b09) OVER g) END AS b09,
  CASE WHEN max(b10) OVER g <> min(b10) OVER g THEN (b10 - min(b10) OVER g) / (max(b10) OVER g - min(b10) OVER g) END AS b10,
  CASE WHEN max(b11) OVER g <> min(b11) OVER g THEN (b11 - min(b11) OVER g) / (max(b11) OVER g - min(b11) OVER g) END AS b11,
  CASE WHEN max(b12) OVER g <> min(b12) OVER g THEN (b12 - min(b12) OVER g) / (max(b12) OVER g - min(b12) OVER g) END AS b12,
  CASE WHEN max(b13) OVER g <> min(b13) OVER g THEN (b13 - min(b13) OVER g) / (max(b13) OVER g - min(b13) OVER g) END AS b13,
  CASE WHEN max(b14) OVER g <> min(b14) OVER g THEN (b14 - min(b14) OVER g) / (max(b14) OVER g - min(b14) OVER g) END AS b14
FROM rows
WINDOW g AS (PARTITION BY game_date, side)
