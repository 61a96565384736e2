-- How often the rotation and the newest announcement named the pitcher who started, per season.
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
), guesses AS (
  SELECT team, game_id, year(game_date) AS season, spID, lag(spID, 5) OVER (PARTITION BY team ORDER BY game_date, game_id) AS rotation FROM log
), sides AS (
  SELECT game_id, team, max(side) AS side FROM coded WHERE team IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT g.season, g.spID, g.rotation, a.spID AS announced
  FROM guesses AS g LEFT JOIN sides AS s USING (game_id, team) LEFT JOIN announced AS a ON a.game_id = s.game_id AND a.side = s.side
  WHERE g.spID IS NOT NULL
)
SELECT CAST(season AS INTEGER) AS season, source, count(*) AS sides, count(guess) AS named, count(*) FILTER (guess = spID) AS hits,
  count(*) FILTER (guess = spID) / nullif(count(guess), 0) AS hit_rate
FROM (SELECT season, spID, 'rotation' AS source, rotation AS guess FROM judged
      UNION ALL SELECT season, spID, 'announced', announced FROM judged)
GROUP BY season, source
