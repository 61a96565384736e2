-- Defend store after a refresh: stored rows plus new pitching features for absent keys.
WITH log AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) AS rn
    FROM box_score) WHERE rn = 1
), twin AS (
  SELECT team, game_id, game_date, lead(game_date) OVER o AS next_date,
    CASE WHEN count(runs_p) OVER w = 5 THEN avg(runs_p) OVER w END AS m_runs_p,
    CASE WHEN count(s01_p) OVER w = 5 THEN avg(s01_p) OVER w END AS m_s01_p,
    CASE WHEN count(s02_p) OVER w = 5 THEN avg(s02_p) OVER w END AS m_s02_p,
    CASE WHEN count(s03_p) OVER w = 5 THEN avg(s03_p) OVER w END AS m_s03_p,
    CASE WHEN count(s04_p) OVER w = 5 THEN avg(s04_p) OVER w END AS m_s04_p,
    CASE WHEN count(s05_p) OVER w = 5 THEN avg(s05_p) OVER w END AS m_s05_p,
    CASE WHEN count(s06_p) OVER w = 5 THEN avg(s06_p) OVER w END AS m_s06_p,
    CASE WHEN count(s07_p) OVER w = 5 THEN avg(s07_p) OVER w END AS m_s07_p,
    CASE WHEN count(s08_p) OVER w = 5 THEN avg(s08_p) OVER w END AS m_s08_p,
    CASE WHEN count(s09_p) OVER w = 5 THEN avg(s09_p) OVER w END AS m_s09_p,
    CASE WHEN count(s10_p) OVER w = 5 THEN avg(s10_p) OVER w END AS m_s10_p,
    CASE WHEN count(s11_p) OVER w = 5 THEN avg(s11_p) OVER w END AS m_s11_p,
    CASE WHEN count(s12_p) OVER w = 5 THEN avg(s12_p) OVER w END AS m_s12_p,
    CASE WHEN count(s13_p) OVER w = 5 THEN avg(s13_p) OVER w END AS m_s13_p,
    CASE WHEN count(s14_p) OVER w = 5 THEN avg(s14_p) OVER w END AS m_s14_p,
    CASE WHEN count(s15_p) OVER w = 5 THEN avg(s15_p) OVER w END AS m_s15_p,
    CASE WHEN count(s16_p) OVER w = 5 THEN avg(s16_p) OVER w END AS m_s16_p
  FROM log
  WINDOW o AS (PARTITION BY team ORDER BY game_date, game_id),
         w AS (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), swin AS (
  SELECT team, spID, game_id, game_date, lead(game_date) OVER o AS next_date,
    CASE WHEN count(runs_p) OVER w = 5 THEN avg(runs_p) OVER w END AS m_runs_p,
    CASE WHEN count(s01_p) OVER w = 5 THEN avg(s01_p) OVER w END AS m_s01_p,
    CASE WHEN count(s02_p) OVER w = 5 THEN avg(s02_p) OVER w END AS m_s02_p,
    CASE WHEN count(s03_p) OVER w = 5 THEN avg(s03_p) OVER w END AS m_s03_p,
    CASE WHEN count(s04_p) OVER w = 5 THEN avg(s04_p) OVER w END AS m_s04_p,
    CASE WHEN count(s05_p) OVER w = 5 THEN avg(s05_p) OVER w END AS m_s05_p,
    CASE WHEN count(s06_p) OVER w = 5 THEN avg(s06_p) OVER w END AS m_s06_p,
    CASE WHEN count(s07_p) OVER w = 5 THEN avg(s07_p) OVER w END AS m_s07_p,
    CASE WHEN count(s08_p) OVER w = 5 THEN avg(s08_p) OVER w END AS m_s08_p,
    CASE WHEN count(s09_p) OVER w = 5 THEN avg(s09_p) OVER w END AS m_s09_p,
    CASE WHEN count(s10_p) OVER w = 5 THEN avg(s10_p) OVER w END AS m_s10_p,
    CASE WHEN count(s11_p) OVER w = 5 THEN avg(s11_p) OVER w END AS m_s11_p,
    CASE WHEN count(s12_p) OVER w = 5 THEN avg(s12_p) OVER w END AS m_s12_p,
    CASE WHEN count(s13_p) OVER w = 5 THEN avg(s13_p) OVER w END AS m_s13_p,
    CASE WHEN count(s14_p) OVER w = 5 THEN avg(s14_p) OVER w END AS m_s14_p,
    CASE WHEN count(s15_p) OVER w = 5 THEN avg(s15_p) OVER w END AS m_s15_p,
    CASE WHEN count(s16_p) OVER w = 5 THEN avg(s16_p) OVER w END AS m_s16_p
  FROM log WHERE spID IS NOT NULL
  WINDOW o AS (PARTITION BY team, spID ORDER BY game_date, game_id),
         w AS (PARTITION BY team, spID ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), firsts AS (
  SELECT team, spID, min((game_date, game_id)) AS first_start FROM log WHERE spID IS NOT NULL GROUP BY team, spID
), scand AS (
  SELECT s.*, f.first_start FROM swin s JOIN firsts f USING (team, spID)
  WHERE s.next_date IS NOT NULL AND s.m_runs_p IS NOT NULL AND s.m_s01_p IS NOT NULL AND s.m_s02_p IS NOT NULL AND s.m_s03_p IS NOT NULL AND s.m_s04_p IS NOT NULL AND s.m_s05_p IS NOT NULL AND s.m_s06_p IS NOT NULL AND s.m_s07_p IS NOT NULL AND s.m_s08_p IS NOT NULL AND s.m_s09_p IS NOT NULL AND s.m_s10_p IS NOT NULL AND s.m_s11_p IS NOT NULL AND s.m_s12_p IS NOT NULL AND s.m_s13_p IS NOT NULL AND s.m_s14_p IS NOT NULL AND s.m_s15_p IS NOT NULL AND s.m_s16_p IS NOT NULL
), spick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, next_date ORDER BY first_start, game_date, game_id) AS rn
    FROM scand) WHERE rn = 1
), tpick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, next_date ORDER BY game_date, game_id) AS rn
    FROM twin WHERE next_date IS NOT NULL AND m_runs_p IS NOT NULL AND m_s01_p IS NOT NULL AND m_s02_p IS NOT NULL AND m_s03_p IS NOT NULL AND m_s04_p IS NOT NULL AND m_s05_p IS NOT NULL AND m_s06_p IS NOT NULL AND m_s07_p IS NOT NULL AND m_s08_p IS NOT NULL AND m_s09_p IS NOT NULL AND m_s10_p IS NOT NULL AND m_s11_p IS NOT NULL AND m_s12_p IS NOT NULL AND m_s13_p IS NOT NULL AND m_s14_p IS NOT NULL AND m_s15_p IS NOT NULL AND m_s16_p IS NOT NULL) WHERE rn = 1
), chosen AS (
  SELECT l.team, l.game_id, l.game_date, l.spID AS g_spID, l.runs_p AS g_runs_p,
    CASE WHEN sp.team IS NOT NULL THEN 'starter' ELSE 'team' END AS source,
    CASE WHEN sp.team IS NOT NULL THEN sp.spID ELSE l.spID END AS spID,
    CASE WHEN sp.team IS NOT NULL THEN sp.game_id ELSE tp.game_id END AS source_game_id,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_runs_p ELSE tp.m_runs_p END AS runs_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s01_p ELSE tp.m_s01_p END AS s01_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s02_p ELSE tp.m_s02_p END AS s02_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s03_p ELSE tp.m_s03_p END AS s03_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s04_p ELSE tp.m_s04_p END AS s04_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s05_p ELSE tp.m_s05_p END AS s05_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s06_p ELSE tp.m_s06_p END AS s06_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s07_p ELSE tp.m_s07_p END AS s07_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s08_p ELSE tp.m_s08_p END AS s08_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s09_p ELSE tp.m_s09_p END AS s09_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s10_p ELSE tp.m_s10_p END AS s10_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s11_p ELSE tp.m_s11_p END AS s11_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s12_p ELSE tp.m_s12_p END AS s12_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s13_p ELSE tp.m_s13_p END AS s13_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s14_p ELSE tp.m_s14_p END AS s14_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s15_p ELSE tp.m_s15_p END AS s15_p,
    CASE WHEN sp.team IS NOT NULL THEN sp.m_s16_p ELSE tp.m_s16_p END AS s16_p
  FROM log l
  LEFT JOIN spick sp ON l.team = sp.team AND l.game_date = sp.next_date
  LEFT JOIN tpick tp ON l.team = tp.team AND l.game_date = tp.next_date
  WHERE sp.team IS NOT NULL OR tp.team IS NOT NULL
), complete AS (
  SELECT team, game_id, game_date, spID, runs_p AS runs_p_x, g_runs_p AS runs_p_y, s01_p, s02_p, s03_p, s04_p, s05_p, s06_p, s07_p, s08_p, s09_p, s10_p, s11_p, s12_p, s13_p, s14_p, s15_p, s16_p FROM chosen
  WHERE spID IS NOT NULL AND g_runs_p IS NOT NULL AND runs_p IS NOT NULL AND s01_p IS NOT NULL AND s02_p IS NOT NULL AND s03_p IS NOT NULL AND s04_p IS NOT NULL AND s05_p IS NOT NULL AND s06_p IS NOT NULL AND s07_p IS NOT NULL AND s08_p IS NOT NULL AND s09_p IS NOT NULL AND s10_p IS NOT NULL AND s11_p IS NOT NULL AND s12_p IS NOT NULL AND s13_p IS NOT NULL AND s14_p IS NOT NULL AND s15_p IS NOT NULL AND s16_p IS NOT NULL
)
SELECT team, game_id, game_date, spID, runs_p_x, runs_p_y, s01_p, s02_p, s03_p, s04_p, s05_p, s06_p, s07_p, s08_p, s09_p, s10_p, s11_p, s12_p, s13_p, s14_p, s15_p, s16_p FROM defend_store
UNION ALL
SELECT c.* FROM complete c ANTI JOIN defend_store d ON c.team = d.team AND c.game_id = d.game_id
