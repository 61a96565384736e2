-- Home and away rows of each game with trimmed team names.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn
    FROM schedule) WHERE rn = 1
)
SELECT game_id, 'home' AS side, regexp_replace(home_name, '^\s+|\s+$', '', 'g') AS team_name, game_date FROM latest
UNION ALL
SELECT game_id, 'away', regexp_replace(away_name, '^\s+|\s+$', '', 'g'), game_date FROM latest
