-- Error of the five-game mean as a runs predictor, per season and overall.
SELECT year(game_date)::INT AS season, count(*) AS rows, avg(pow(runs_x - runs_y, 2)) AS mse, avg(abs(runs_x - runs_y)) AS mae
FROM attack_store GROUP BY ROLLUP (year(game_date))
