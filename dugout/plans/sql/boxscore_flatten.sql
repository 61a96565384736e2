-- The flat team-game log from the latest complete document of each game.
WITH docs AS (
  SELECT game_id, fetched_at, home_name, payload, jp, coalesce(json_type(jp) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (game_id, fetched_at) *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) AS rn FROM docs
    WHERE is_object AND json_type(jp, '$.home.teamStats') = 'OBJECT' AND json_type(jp, '$.away.teamStats') = 'OBJECT'
  ) WHERE rn = 1
), sides AS (
  SELECT 0 AS side_rank,
    upper(regexp_replace(json_extract_string(jp, '$.teamInfo.home.abbreviation'), '^\s+|\s+$', '', 'g')) AS team,
    game_id,
    (CASE WHEN regexp_full_match(json_extract_string(jp, '$.gameDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(json_extract_string(jp, '$.gameDate'), '%Y-%m-%d')::DATE END) AS game_date,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.pitchers[0]'), ' 	
') AS DOUBLE) END)::BIGINT END) AS spID,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.runs'), ' 	
') AS DOUBLE) END)::BIGINT END) AS runs, (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END)::BIGINT END) AS runs_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.atBats'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.atBats'), ' 	
') AS DOUBLE) END) AS b01,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.hits'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.hits'), ' 	
') AS DOUBLE) END) AS b02,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.doubles'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.doubles'), ' 	
') AS DOUBLE) END) AS b03,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.triples'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.triples'), ' 	
') AS DOUBLE) END) AS b04,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.homeRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.homeRuns'), ' 	
') AS DOUBLE) END) AS b05,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.rbi'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.rbi'), ' 	
') AS DOUBLE) END) AS b06,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.baseOnBalls'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.baseOnBalls'), ' 	
') AS DOUBLE) END) AS b07,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.strikeOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.strikeOuts'), ' 	
') AS DOUBLE) END) AS b08,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.leftOnBase'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.leftOnBase'), ' 	
') AS DOUBLE) END) AS b09,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.stolenBases'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.stolenBases'), ' 	
') AS DOUBLE) END) AS b10,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.avg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.avg'), ' 	
') AS DOUBLE) END) AS b11,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.obp'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.obp'), ' 	
') AS DOUBLE) END) AS b12,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.slg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.slg'), ' 	
') AS DOUBLE) END) AS b13,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.ops'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.batting.ops'), ' 	
') AS DOUBLE) END) AS b14,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE) END) AS s01_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.hits'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.hits'), ' 	
') AS DOUBLE) END) AS s02_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.earnedRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.earnedRuns'), ' 	
') AS DOUBLE) END) AS s03_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.baseOnBalls'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.baseOnBalls'), ' 	
') AS DOUBLE) END) AS s04_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.strikeOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.strikeOuts'), ' 	
') AS DOUBLE) END) AS s05_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.homeRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.homeRuns'), ' 	
') AS DOUBLE) END) AS s06_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.pitchesThrown'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.pitchesThrown'), ' 	
') AS DOUBLE) END) AS s07_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.strikes'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.strikes'), ' 	
') AS DOUBLE) END) AS s08_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.era'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.era'), ' 	
') AS DOUBLE) END) AS s09_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.whip'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.whip'), ' 	
') AS DOUBLE) END) AS s10_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.battersFaced'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.battersFaced'), ' 	
') AS DOUBLE) END) AS s11_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.outs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.outs'), ' 	
') AS DOUBLE) END) AS s12_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.hitBatsmen'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.hitBatsmen'), ' 	
') AS DOUBLE) END) AS s13_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.wildPitches'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.wildPitches'), ' 	
') AS DOUBLE) END) AS s14_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.balks'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.balks'), ' 	
') AS DOUBLE) END) AS s15_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.groundOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.home.teamStats.pitching.groundOuts'), ' 	
') AS DOUBLE) END) AS s16_p,
    fetched_at AS loaded_at
  FROM latest
  UNION ALL
  SELECT 1 AS side_rank,
    upper(regexp_replace(json_extract_string(jp, '$.teamInfo.away.abbreviation'), '^\s+|\s+$', '', 'g')) AS team,
    game_id,
    (CASE WHEN regexp_full_match(json_extract_string(jp, '$.gameDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(json_extract_string(jp, '$.gameDate'), '%Y-%m-%d')::DATE END) AS game_date,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.pitchers[0]'), ' 	
') AS DOUBLE) END)::BIGINT END) AS spID,
    (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.runs'), ' 	
') AS DOUBLE) END)::BIGINT END) AS runs, (CASE WHEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END) = floor((CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.runs'), ' 	
') AS DOUBLE) END)::BIGINT END) AS runs_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.atBats'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.atBats'), ' 	
') AS DOUBLE) END) AS b01,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.hits'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.hits'), ' 	
') AS DOUBLE) END) AS b02,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.doubles'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.doubles'), ' 	
') AS DOUBLE) END) AS b03,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.triples'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.triples'), ' 	
') AS DOUBLE) END) AS b04,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.homeRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.homeRuns'), ' 	
') AS DOUBLE) END) AS b05,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.rbi'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.rbi'), ' 	
') AS DOUBLE) END) AS b06,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.baseOnBalls'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.baseOnBalls'), ' 	
') AS DOUBLE) END) AS b07,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.strikeOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.strikeOuts'), ' 	
') AS DOUBLE) END) AS b08,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.leftOnBase'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.leftOnBase'), ' 	
') AS DOUBLE) END) AS b09,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.stolenBases'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.stolenBases'), ' 	
') AS DOUBLE) END) AS b10,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.avg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.avg'), ' 	
') AS DOUBLE) END) AS b11,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.obp'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.obp'), ' 	
') AS DOUBLE) END) AS b12,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.slg'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.slg'), ' 	
') AS DOUBLE) END) AS b13,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.ops'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.batting.ops'), ' 	
') AS DOUBLE) END) AS b14,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.inningsPitched'), ' 	
') AS DOUBLE) END) AS s01_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.hits'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.hits'), ' 	
') AS DOUBLE) END) AS s02_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.earnedRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.earnedRuns'), ' 	
') AS DOUBLE) END) AS s03_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.baseOnBalls'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.baseOnBalls'), ' 	
') AS DOUBLE) END) AS s04_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.strikeOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.strikeOuts'), ' 	
') AS DOUBLE) END) AS s05_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.homeRuns'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.homeRuns'), ' 	
') AS DOUBLE) END) AS s06_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.pitchesThrown'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.pitchesThrown'), ' 	
') AS DOUBLE) END) AS s07_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.strikes'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.strikes'), ' 	
') AS DOUBLE) END) AS s08_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.era'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.era'), ' 	
') AS DOUBLE) END) AS s09_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.whip'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.whip'), ' 	
') AS DOUBLE) END) AS s10_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.battersFaced'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.battersFaced'), ' 	
') AS DOUBLE) END) AS s11_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.outs'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.outs'), ' 	
') AS DOUBLE) END) AS s12_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.hitBatsmen'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.hitBatsmen'), ' 	
') AS DOUBLE) END) AS s13_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.wildPitches'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.wildPitches'), ' 	
') AS DOUBLE) END) AS s14_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.balks'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.balks'), ' 	
') AS DOUBLE) END) AS s15_p,
    (CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.groundOuts'), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(jp, '$.away.teamStats.pitching.groundOuts'), ' 	
') AS DOUBLE) END) AS s16_p,
    fetched_at AS loaded_at
  FROM latest
), flat AS (
  SELECT * EXCLUDE (side_rank, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY side_rank) AS rn FROM sides) WHERE rn = 1
)
SELECT * FROM flat
