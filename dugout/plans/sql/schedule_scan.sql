-- Newest state of the games dated 2018-07-01 to 2018-07-11.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn
    FROM schedule) WHERE rn = 1
)
SELECT game_id, game_date, home_name, away_name, game_type, status, game_num, home_score, away_score
FROM latest WHERE game_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-11'
