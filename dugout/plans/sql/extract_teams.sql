-- Team codes and ids from each document's team info.
WITH docs AS (
  SELECT game_id, fetched_at, home_name, payload, jp, coalesce(json_type(jp) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (game_id, fetched_at) *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw)
)
SELECT game_id, fetched_at,
  json_extract_string(jp, '$.teamInfo.home.abbreviation') AS home_code,
  json_extract_string(jp, '$.teamInfo.away.abbreviation') AS away_code,
  (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.home.id'), ' 	
') AS DOUBLE) END)::BIGINT END) AS home_team_id,
  (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.teamInfo.away.id'), ' 	
') AS DOUBLE) END)::BIGINT END) AS away_team_id
FROM docs WHERE is_object AND json_type(jp, '$.teamInfo') = 'OBJECT'
