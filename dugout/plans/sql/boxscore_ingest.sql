-- First valid document of each game scheduled 2018-07-01 to 2018-07-11.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn FROM schedule) WHERE rn = 1
), docs AS (
  SELECT * FROM (
    SELECT b.*, CASE WHEN json_valid(b.payload) THEN b.payload END AS jp
    FROM boxscore_raw b SEMI JOIN latest l ON l.game_id = b.game_id
      AND l.game_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-11')
  WHERE coalesce(json_type(jp) = 'OBJECT', false) AND json_type(jp, '$.teamInfo') = 'OBJECT'
)
SELECT game_id, regexp_replace(home_name, '^\s+|\s+$', '', 'g') AS home_name, fetched_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS rn FROM docs) WHERE rn = 1
