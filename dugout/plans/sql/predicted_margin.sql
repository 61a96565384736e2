-- Home minus away win rate from stored runs scored and allowed.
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
), rates AS (
  SELECT a.team, a.game_id,
    CASE WHEN a.runs_x >= 0 AND d.runs_p_x >= 0 AND (a.runs_x > 0 OR d.runs_p_x > 0)
         THEN pow(a.runs_x, 1.83) / (pow(a.runs_x, 1.83) + pow(d.runs_p_x, 1.83)) END AS win_rate
  FROM attack_store a JOIN defend_store d ON a.team = d.team AND a.game_id = d.game_id
)
SELECT s.game_id, s.home, s.away, h.win_rate AS win_rate_x, w.win_rate AS win_rate_y, h.win_rate - w.win_rate AS winner
FROM slate s JOIN rates h ON h.team = s.home AND h.game_id = s.game_id JOIN rates w ON w.team = s.away AND w.game_id = s.game_id
