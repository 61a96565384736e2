-- The team code of every name in the schedule, from the documents of the games that it stands in.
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
)
SELECT n.team_name, arg_min(s.code, (-s.games, s.code)) AS code, coalesce(max(s.games), 0) AS games, count(s.code) AS codes
FROM (SELECT DISTINCT team_name FROM names WHERE team_name <> '') AS n LEFT JOIN support AS s USING (team_name)
GROUP BY n.team_name
