-- Attack store after a refresh: stored rows plus new labelled batting features for absent keys.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
), win AS (
  SELECT team, game_id, game_date, lead(game_date) OVER o AS next_date,
    CASE WHEN count(runs) OVER w = 5 THEN avg(runs) OVER w END AS m_runs,
    CASE WHEN count(b01) OVER w = 5 THEN avg(b01) OVER w END AS m_b01,
    CASE WHEN count(b02) OVER w = 5 THEN avg(b02) OVER w END AS m_b02,
    CASE WHEN count(b03) OVER w = 5 THEN avg(b03) OVER w END AS m_b03,
    CASE WHEN count(b04) OVER w = 5 THEN avg(b04) OVER w END AS m_b04,
    CASE WHEN count(b05) OVER w = 5 THEN avg(b05) OVER w END AS m_b05,
    CASE WHEN count(b06) OVER w = 5 THEN avg(b06) OVER w END AS m_b06,
    CASE WHEN count(b07) OVER w = 5 THEN avg(b07) OVER w END AS m_b07,
    CASE WHEN count(b08) OVER w = 5 THEN avg(b08) OVER w END AS m_b08,
    CASE WHEN count(b09) OVER w = 5 THEN avg(b09) OVER w END AS m_b09,
    CASE WHEN count(b10) OVER w = 5 THEN avg(b10) OVER w END AS m_b10,
    CASE WHEN count(b11) OVER w = 5 THEN avg(b11) OVER w END AS m_b11,
    CASE WHEN count(b12) OVER w = 5 THEN avg(b12) OVER w END AS m_b12,
    CASE WHEN count(b13) OVER w = 5 THEN avg(b13) OVER w END AS m_b13,
    CASE WHEN count(b14) OVER w = 5 THEN avg(b14) OVER w END AS m_b14
  FROM log
  WINDOW o AS (PARTITION BY team ORDER BY game_date, game_id),
         w AS (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, next_date ORDER BY game_date, game_id) AS rn
    FROM win WHERE next_date IS NOT NULL AND m_runs IS NOT NULL AND m_b01 IS NOT NULL AND m_b02 IS NOT NULL AND m_b03 IS NOT NULL AND m_b04 IS NOT NULL AND m_b05 IS NOT NULL AND m_b06 IS NOT NULL AND m_b07 IS NOT NULL AND m_b08 IS NOT NULL AND m_b09 IS NOT NULL AND m_b10 IS NOT NULL AND m_b11 IS NOT NULL AND m_b12 IS NOT NULL AND m_b13 IS NOT NULL AND m_b14 IS NOT NULL) WHERE rn = 1
), fresh AS (
  SELECT l.team, l.game_id, l.game_date, l.spID, s.m_runs AS runs_x, l.runs AS runs_y,
    s.m_b01 AS b01,
    s.m_b02 AS b02,
    s.m_b03 AS b03,
    s.m_b04 AS b04,
    s.m_b05 AS b05,
    s.m_b06 AS b06,
    s.m_b07 AS b07,
    s.m_b08 AS b08,
    s.m_b09 AS b09,
    s.m_b10 AS b10,
    s.m_b11 AS b11,
    s.m_b12 AS b12,
    s.m_b13 AS b13,
    s.m_b14 AS b14
  FROM log l JOIN src s ON l.team = s.team AND l.game_date = s.next_date
), complete AS (
  SELECT * FROM fresh WHERE spID IS NOT NULL AND runs_y IS NOT NULL AND runs_x IS NOT NULL
)
SELECT team, game_id, game_date, spID, runs_x, runs_y, b01, b02, b03, b04, b05, b06, b07, b08, b09, b10, b11, b12, b13, b14 FROM attack_store
UNION ALL
SELECT c.team, c.game_id, c.game_date, c.spID, c.runs_x, c.runs_y, c.b01, c.b02, c.b03, c.b04, c.b05, c.b06, c.b07, c.b08, c.b09, c.b10, c.b11, c.b12, c.b13, c.b14
FROM complete c ANTI JOIN attack_store a ON c.team = a.team AND c.game_id = a.game_id
