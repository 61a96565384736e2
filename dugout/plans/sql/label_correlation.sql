-- Pearson correlation of each attack column with runs_y.
SELECT 'runs_x' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT runs_x::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE runs_x IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'runs_y' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN 1.0 END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT runs_y::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE runs_y IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b01' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b01::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b01 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b02' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b02::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b02 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b03' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b03::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b03 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b04' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b04::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b04 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b05' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b05::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b05 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b06' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b06::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b06 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b07' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b07::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b07 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b08' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b08::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b08 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b09' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b09::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b09 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b10' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b10::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b10 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b11' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b11::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b11 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b12' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b12::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b12 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b13' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b13::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b13 IS NOT NULL AND runs_y IS NOT NULL))
UNION ALL
SELECT 'b14' AS "column",
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS corr
FROM (SELECT count(*) AS n, covar_samp(x, y) AS cv, var_samp(x) AS vx, var_samp(y) AS vy
      FROM (SELECT b14::DOUBLE AS x, runs_y::DOUBLE AS y FROM attack_store WHERE b14 IS NOT NULL AND runs_y IS NOT NULL))