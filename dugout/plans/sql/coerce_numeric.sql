-- Rate statistics held as text, per side, read as numbers.
WITH docs AS (
  SELECT game_id, fetched_at, home_name, payload, jp, coalesce(json_type(jp) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (game_id, fetched_at) *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw)
)
SELECT game_id, fetched_at, 'home' AS side,
  (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.avg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.avg'), ' 	
') AS DOUBLE) END) AS avg, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.obp'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.obp'), ' 	
') AS DOUBLE) END) AS obp, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.slg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.slg'), ' 	
') AS DOUBLE) END) AS slg, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.ops'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.ops'), ' 	
') AS DOUBLE) END) AS ops,
  (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.era'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.era'), ' 	
') AS DOUBLE) END) AS era, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.whip'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.whip'), ' 	
') AS DOUBLE) END) AS whip, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE) END) AS innings
FROM docs WHERE is_object AND json_type(jp, '$.home.teamStats') = 'OBJECT'
UNION ALL
SELECT game_id, fetched_at, 'away' AS side,
  (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.avg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.avg'), ' 	
') AS DOUBLE) END) AS avg, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.obp'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.obp'), ' 	
') AS DOUBLE) END) AS obp, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.slg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.slg'), ' 	
') AS DOUBLE) END) AS slg, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.ops'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.ops'), ' 	
') AS DOUBLE) END) AS ops,
  (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.era'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.era'), ' 	
') AS DOUBLE) END) AS era, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.whip'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.whip'), ' 	
') AS DOUBLE) END) AS whip, (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE) END) AS innings
FROM docs WHERE is_object AND json_type(jp, '$.away.teamStats') = 'OBJECT'
