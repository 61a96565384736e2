-- Expected starter and pitching form of both sides of every game not played yet.
WITH documents AS (
  SELECT game_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM boxscore_raw
), first_documents AS (
  SELECT * FROM documents WHERE json_type(doc, '$.teamInfo') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) = 1
), game_codes AS (
  SELECT game_id, side, upper(trim(doc ->> ('$.teamInfo.' || side || '.abbreviation'))) AS code
  FROM first_documents, (VALUES ('home'), ('away')) AS s(side)
), names AS (
  SELECT DISTINCT game_id, side, lower(regexp_replace(trim(CASE side WHEN 'home' THEN home_name ELSE away_name END), '\s+', ' ', 'g')) AS team_name
  FROM schedule, (VALUES ('home'), ('away')) AS s(side)
), support AS (
  SELECT team_name, code, count(DISTINCT game_id) AS games
  FROM names JOIN game_codes USING (game_id, side) WHERE code <> '' GROUP BY ALL
), codes AS (
  SELECT team_name, code FROM support
  QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY games DESC, code) = 1
), log AS (
  SELECT * FROM box_score QUALIFY row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at DESC) = 1
), latest AS (
  SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) = 1
), coded AS (
  SELECT l.*, s.side, c.code AS team
  FROM latest AS l CROSS JOIN (VALUES ('home'), ('away')) AS s(side)
  LEFT JOIN codes AS c ON c.team_name = lower(regexp_replace(trim(CASE side WHEN 'home' THEN home_name ELSE away_name END), '\s+', ' ', 'g'))
), announced AS (
  SELECT game_id, side, spID FROM probable_starters
  QUALIFY row_number() OVER (PARTITION BY game_id, side ORDER BY announced_at DESC) = 1
), expected AS (
  SELECT team, game_no - games + 5 AS turn, spID AS expected FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_date, game_id) AS game_no, count(*) OVER (PARTITION BY team) AS games FROM log)
  WHERE games >= 5 AND game_no > games - 5
), ahead AS (
  SELECT *, (dense_rank() OVER (PARTITION BY team ORDER BY game_date, game_num, game_id) - 1) % 5 + 1 AS turn
  FROM coded WHERE status IN ('Scheduled', 'Pre-Game', 'Warmup', 'In Progress')
), picked AS (
  SELECT h.game_id, h.side, h.game_date, h.team, coalesce(a.spID, e.expected) AS spID,
    CASE WHEN a.spID IS NOT NULL THEN 'announced' WHEN e.expected IS NOT NULL THEN 'rotation' END AS source
  FROM ahead AS h LEFT JOIN announced AS a USING (game_id, side) LEFT JOIN expected AS e ON e.team = h.team AND e.turn = h.turn
), team_windows AS (
  SELECT team, game_id, game_date, count(runs_p + s01_p + s02_p + s03_p + s04_p + s05_p + s06_p + s07_p + s08_p + s09_p + s10_p + s11_p + s12_p + s13_p + s14_p + s15_p + s16_p) OVER w AS complete,
    avg(runs_p) OVER w AS m_runs_p,
    avg(s01_p) OVER w AS m_s01_p,
    avg(s02_p) OVER w AS m_s02_p,
    avg(s03_p) OVER w AS m_s03_p,
    avg(s04_p) OVER w AS m_s04_p,
    avg(s05_p) OVER w AS m_s05_p,
    avg(s06_p) OVER w AS m_s06_p,
    avg(s07_p) OVER w AS m_s07_p,
    avg(s08_p) OVER w AS m_s08_p,
    avg(s09_p) OVER w AS m_s09_p,
    avg(s10_p) OVER w AS m_s10_p,
    avg(s11_p) OVER w AS m_s11_p,
    avg(s12_p) OVER w AS m_s12_p,
    avg(s13_p) OVER w AS m_s13_p,
    avg(s14_p) OVER w AS m_s14_p,
    avg(s15_p) OVER w AS m_s15_p,
    avg(s16_p) OVER w AS m_s16_p
  FROM log WINDOW w AS (PARTITION BY team ORDER BY game_date, game_id ROWS 4 PRECEDING)
), starter_windows AS (
  SELECT team, spID, game_id, game_date, count(runs_p + s01_p + s02_p + s03_p + s04_p + s05_p + s06_p + s07_p + s08_p + s09_p + s10_p + s11_p + s12_p + s13_p + s14_p + s15_p + s16_p) OVER w AS complete,
    avg(runs_p) OVER w AS m_runs_p,
    avg(s01_p) OVER w AS m_s01_p,
    avg(s02_p) OVER w AS m_s02_p,
    avg(s03_p) OVER w AS m_s03_p,
    avg(s04_p) OVER w AS m_s04_p,
    avg(s05_p) OVER w AS m_s05_p,
    avg(s06_p) OVER w AS m_s06_p,
    avg(s07_p) OVER w AS m_s07_p,
    avg(s08_p) OVER w AS m_s08_p,
    avg(s09_p) OVER w AS m_s09_p,
    avg(s10_p) OVER w AS m_s10_p,
    avg(s11_p) OVER w AS m_s11_p,
    avg(s12_p) OVER w AS m_s12_p,
    avg(s13_p) OVER w AS m_s13_p,
    avg(s14_p) OVER w AS m_s14_p,
    avg(s15_p) OVER w AS m_s15_p,
    avg(s16_p) OVER w AS m_s16_p
  FROM log WHERE spID IS NOT NULL WINDOW w AS (PARTITION BY team, spID ORDER BY game_date, game_id ROWS 4 PRECEDING)
), team_form AS (
  SELECT * FROM team_windows WHERE complete = 5 QUALIFY row_number() OVER (PARTITION BY team ORDER BY game_date DESC, game_id DESC) = 1
), starter_form AS (
  SELECT * FROM starter_windows WHERE complete = 5 QUALIFY row_number() OVER (PARTITION BY team, spID ORDER BY game_date DESC, game_id DESC) = 1
)
SELECT p.game_id, p.side, p.game_date, p.team, p.spID, p.source,
  CASE WHEN s.team IS NOT NULL THEN 'starter' WHEN t.team IS NOT NULL THEN 'team' END AS form,
  coalesce(s.game_date, t.game_date) AS as_of_date,
  coalesce(s.m_runs_p, t.m_runs_p) AS runs_p_x,
  coalesce(s.m_s01_p, t.m_s01_p) AS s01_p,
  coalesce(s.m_s02_p, t.m_s02_p) AS s02_p,
  coalesce(s.m_s03_p, t.m_s03_p) AS s03_p,
  coalesce(s.m_s04_p, t.m_s04_p) AS s04_p,
  coalesce(s.m_s05_p, t.m_s05_p) AS s05_p,
  coalesce(s.m_s06_p, t.m_s06_p) AS s06_p,
  coalesce(s.m_s07_p, t.m_s07_p) AS s07_p,
  coalesce(s.m_s08_p, t.m_s08_p) AS s08_p,
  coalesce(s.m_s09_p, t.m_s09_p) AS s09_p,
  coalesce(s.m_s10_p, t.m_s10_p) AS s10_p,
  coalesce(s.m_s11_p, t.m_s11_p) AS s11_p,
  coalesce(s.m_s12_p, t.m_s12_p) AS s12_p,
  coalesce(s.m_s13_p, t.m_s13_p) AS s13_p,
  coalesce(s.m_s14_p, t.m_s14_p) AS s14_p,
  coalesce(s.m_s15_p, t.m_s15_p) AS s15_p,
  coalesce(s.m_s16_p, t.m_s16_p) AS s16_p
FROM picked AS p LEFT JOIN starter_form AS s ON s.team = p.team AND s.spID = p.spID LEFT JOIN team_form AS t ON t.team = p.team
