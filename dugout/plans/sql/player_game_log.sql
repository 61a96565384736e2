-- One row per player and game from the latest complete document of each game.
WITH documents AS (
  SELECT game_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM boxscore_raw
), latest AS (
  SELECT * FROM documents
  WHERE json_type(doc, '$.home.teamStats') = 'OBJECT' AND json_type(doc, '$.away.teamStats') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
), sides AS (
  SELECT game_id, side, upper(trim(doc ->> ('$.teamInfo.' || side || '.abbreviation'))) AS team,
    TRY_CAST(doc ->> '$.gameDate' AS DATE) AS game_date, json_extract(doc, '$.' || side) AS box
  FROM latest, (VALUES ('home'), ('away')) AS s(side)
), entries AS (
  SELECT *, unnest(json_keys(box, '$.players')) AS name FROM sides
), players AS (
  SELECT *, CAST(substr(name, 3) AS BIGINT) AS player_id, json_extract(box, '$.players.' || name) AS player
  FROM entries WHERE regexp_full_match(name, 'ID[0-9]+')
)
SELECT game_id, side, player_id, team, game_date, player ->> '$.position' AS position,
  coalesce(list_contains(CAST(box -> '$.battingOrder' AS BIGINT[]), player_id), false)
    OR coalesce(CAST(box ->> '$.pitchers[0]' AS BIGINT) = player_id, false) AS started,
  TRY_CAST(player ->> '$.stats.batting.atBats' AS BIGINT) AS at_bats,
  TRY_CAST(player ->> '$.stats.batting.hits' AS BIGINT) AS hits,
  TRY_CAST(player ->> '$.stats.batting.runs' AS BIGINT) AS runs,
  TRY_CAST(player ->> '$.stats.batting.baseOnBalls' AS BIGINT) AS walks,
  TRY_CAST(player ->> '$.stats.batting.strikeOuts' AS BIGINT) AS strikeouts,
  TRY_CAST(player ->> '$.stats.pitching.outs' AS BIGINT) AS outs,
  TRY_CAST(player ->> '$.stats.pitching.hits' AS BIGINT) AS hits_allowed,
  TRY_CAST(player ->> '$.stats.pitching.earnedRuns' AS BIGINT) AS earned_runs,
  TRY_CAST(player ->> '$.stats.pitching.strikeOuts' AS BIGINT) AS strikeouts_pitched,
  TRY_CAST(player ->> '$.stats.pitching.numberOfPitches' AS BIGINT) AS pitches
FROM players
