-- One row per slate game from its home and away attack rows.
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
)
SELECT s.game_id, s.home, s.away, h.runs_x AS runs_x_x, h.runs_y AS runs_y_x, a.runs_x AS runs_x_y, a.runs_y AS runs_y_y,
  h.runs_y - a.runs_y AS real_winner
FROM slate s JOIN attack_store h ON h.team = s.home AND h.game_id = s.game_id
JOIN attack_store a ON a.team = s.away AND a.game_id = s.game_id
