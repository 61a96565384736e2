-- Leak-free defend features: the game's starter's five starts before its date, else the team's five games.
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
), slast AS (
  SELECT * FROM swin WHERE next_date > game_date
), tlast AS (
  SELECT * FROM twin WHERE next_date > game_date
), pick AS (
  SELECT l.team, l.game_id, l.game_date, l.spID, l.runs_p AS runs_p_y,
    s.m_runs_p IS NOT NULL AND s.m_s01_p IS NOT NULL AND s.m_s02_p IS NOT NULL AND s.m_s03_p IS NOT NULL AND s.m_s04_p IS NOT NULL AND s.m_s05_p IS NOT NULL AND s.m_s06_p IS NOT NULL AND s.m_s07_p IS NOT NULL AND s.m_s08_p IS NOT NULL AND s.m_s09_p IS NOT NULL AND s.m_s10_p IS NOT NULL AND s.m_s11_p IS NOT NULL AND s.m_s12_p IS NOT NULL AND s.m_s13_p IS NOT NULL AND s.m_s14_p IS NOT NULL AND s.m_s15_p IS NOT NULL AND s.m_s16_p IS NOT NULL AS s_ok, t.m_runs_p IS NOT NULL AND t.m_s01_p IS NOT NULL AND t.m_s02_p IS NOT NULL AND t.m_s03_p IS NOT NULL AND t.m_s04_p IS NOT NULL AND t.m_s05_p IS NOT NULL AND t.m_s06_p IS NOT NULL AND t.m_s07_p IS NOT NULL AND t.m_s08_p IS NOT NULL AND t.m_s09_p IS NOT NULL AND t.m_s10_p IS NOT NULL AND t.m_s11_p IS NOT NULL AND t.m_s12_p IS NOT NULL AND t.m_s13_p IS NOT NULL AND t.m_s14_p IS NOT NULL AND t.m_s15_p IS NOT NULL AND t.m_s16_p IS NOT NULL AS t_ok,
    s.m_runs_p AS s_runs_p, t.m_runs_p AS t_runs_p,
    s.m_s01_p AS s_s01_p, t.m_s01_p AS t_s01_p,
    s.m_s02_p AS s_s02_p, t.m_s02_p AS t_s02_p,
    s.m_s03_p AS s_s03_p, t.m_s03_p AS t_s03_p,
    s.m_s04_p AS s_s04_p, t.m_s04_p AS t_s04_p,
    s.m_s05_p AS s_s05_p, t.m_s05_p AS t_s05_p,
    s.m_s06_p AS s_s06_p, t.m_s06_p AS t_s06_p,
    s.m_s07_p AS s_s07_p, t.m_s07_p AS t_s07_p,
    s.m_s08_p AS s_s08_p, t.m_s08_p AS t_s08_p,
    s.m_s09_p AS s_s09_p, t.m_s09_p AS t_s09_p,
    s.m_s10_p AS s_s10_p, t.m_s10_p AS t_s10_p,
    s.m_s11_p AS s_s11_p, t.m_s11_p AS t_s11_p,
    s.m_s12_p AS s_s12_p, t.m_s12_p AS t_s12_p,
    s.m_s13_p AS s_s13_p, t.m_s13_p AS t_s13_p,
    s.m_s14_p AS s_s14_p, t.m_s14_p AS t_s14_p,
    s.m_s15_p AS s_s15_p, t.m_s15_p AS t_s15_p,
    s.m_s16_p AS s_s16_p, t.m_s16_p AS t_s16_p
  FROM log l
  LEFT JOIN slast s ON l.team = s.team AND l.spID = s.spID AND l.game_date = s.next_date
  LEFT JOIN tlast t ON l.team = t.team AND l.game_date = t.next_date
  WHERE l.spID IS NOT NULL AND l.runs_p IS NOT NULL
)
SELECT team, game_id, game_date, spID,
  CASE WHEN s_ok THEN s_runs_p ELSE t_runs_p END AS runs_p_x, runs_p_y,
  CASE WHEN s_ok THEN s_s01_p ELSE t_s01_p END AS s01_p,
  CASE WHEN s_ok THEN s_s02_p ELSE t_s02_p END AS s02_p,
  CASE WHEN s_ok THEN s_s03_p ELSE t_s03_p END AS s03_p,
  CASE WHEN s_ok THEN s_s04_p ELSE t_s04_p END AS s04_p,
  CASE WHEN s_ok THEN s_s05_p ELSE t_s05_p END AS s05_p,
  CASE WHEN s_ok THEN s_s06_p ELSE t_s06_p END AS s06_p,
  CASE WHEN s_ok THEN s_s07_p ELSE t_s07_p END AS s07_p,
  CASE WHEN s_ok THEN s_s08_p ELSE t_s08_p END AS s08_p,
  CASE WHEN s_ok THEN s_s09_p ELSE t_s09_p END AS s09_p,
  CASE WHEN s_ok THEN s_s10_p ELSE t_s10_p END AS s10_p,
  CASE WHEN s_ok THEN s_s11_p ELSE t_s11_p END AS s11_p,
  CASE WHEN s_ok THEN s_s12_p ELSE t_s12_p END AS s12_p,
  CASE WHEN s_ok THEN s_s13_p ELSE t_s13_p END AS s13_p,
  CASE WHEN s_ok THEN s_s14_p ELSE t_s14_p END AS s14_p,
  CASE WHEN s_ok THEN s_s15_p ELSE t_s15_p END AS s15_p,
  CASE WHEN s_ok THEN s_s16_p ELSE t_s16_p END AS s16_p
FROM pick WHERE s_ok OR t_ok
