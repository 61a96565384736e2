-- Home runs minus away runs of games with both scores.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn
    FROM schedule) WHERE rn = 1
)
SELECT game_id, game_date, home_score, away_score, home_score - away_score AS real_winner FROM latest
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
