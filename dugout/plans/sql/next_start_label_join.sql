-- Every complete starter window whose pitcher's next start is on a game's date, paired with that game.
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
)
SELECT l.team, l.game_id, s.spID AS starter, s.game_id AS source_game_id
FROM log l JOIN swin s ON l.team = s.team AND l.game_date = s.next_date
WHERE s.m_runs_p IS NOT NULL AND s.m_s01_p IS NOT NULL AND s.m_s02_p IS NOT NULL AND s.m_s03_p IS NOT NULL AND s.m_s04_p IS NOT NULL AND s.m_s05_p IS NOT NULL AND s.m_s06_p IS NOT NULL AND s.m_s07_p IS NOT NULL AND s.m_s08_p IS NOT NULL AND s.m_s09_p IS NOT NULL AND s.m_s10_p IS NOT NULL AND s.m_s11_p IS NOT NULL AND s.m_s12_p IS NOT NULL AND s.m_s13_p IS NOT NULL AND s.m_s14_p IS NOT NULL AND s.m_s15_p IS NOT NULL AND s.m_s16_p IS NOT NULL
