WITH pulls AS (
  SELECT DISTINCT ON (game_id, pulled_at) * FROM schedule
), marked AS (
  SELECT *, row_number() OVER w = 1
    OR (game_date, game_type, status, home_score, away_score) IS DISTINCT FROM
       lag((game_date, game_type, status, home_score, away_score)) OVER w AS begins
  FROM pulls WINDOW w AS (PARTITION BY game_id ORDER BY pulled_at)
), numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY game_id ORDER BY pulled_at)::int AS period FROM marked
), periods AS (
  SELECT game_id, period, min(pulled_at) AS valid_from, any_value(game_date) AS game_date, any_value(game_type) AS game_type,
    any_value(status) AS status, any_value(home_score) AS home_score, any_value(away_score) AS away_score, count(*) AS pulls
  FROM numbered GROUP BY game_id, period
)
SELECT game_id, period, valid_from, lead(valid_from) OVER (PARTITION BY game_id ORDER BY period) AS valid_to,
  game_date, game_type, status, home_score, away_score, pulls
FROM periods
