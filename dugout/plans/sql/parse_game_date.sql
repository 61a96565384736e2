-- Game dates held as text in the documents.
WITH docs AS (
  SELECT game_id, fetched_at, home_name, payload, jp, coalesce(json_type(jp) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (game_id, fetched_at) *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw)
)
SELECT game_id, fetched_at,
  (CASE WHEN regexp_full_match(json_extract_string(jp, '$.gameDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(json_extract_string(jp, '$.gameDate'), '%Y-%m-%d')::DATE END) AS game_date,
  (CASE WHEN regexp_full_match(substr(json_extract_string(jp, '$.gameId'), 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(substr(json_extract_string(jp, '$.gameId'), 1, 10), '%Y/%m/%d')::DATE END) AS slug_date
FROM docs WHERE is_object
