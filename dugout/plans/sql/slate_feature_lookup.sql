-- Stored attack and defend rows of each slate game side.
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
), sides AS (
  SELECT game_id, 'home' AS side, home AS team FROM slate UNION ALL SELECT game_id, 'away', away FROM slate
)
SELECT s.game_id, s.side, 'att' AS kind, s.team, a.spID FROM sides s JOIN attack_store a ON a.team = s.team AND a.game_id = s.game_id
UNION ALL
SELECT s.game_id, s.side, 'def', s.team, d.spID FROM sides s JOIN defend_store d ON d.team = s.team AND d.game_id = s.game_id
