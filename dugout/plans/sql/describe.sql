-- Count, mean, sample deviation, min, quartiles and max of each attack column.
SELECT 'runs_x' AS "column", count(runs_x) AS count, avg(runs_x) AS mean,
  CASE WHEN count(runs_x) >= 2 THEN stddev_samp(runs_x) END AS std, min(runs_x)::DOUBLE AS min,
  quantile_cont(runs_x, 0.25) AS q25, quantile_cont(runs_x, 0.5) AS q50, quantile_cont(runs_x, 0.75) AS q75, max(runs_x)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'runs_y' AS "column", count(runs_y) AS count, avg(runs_y) AS mean,
  CASE WHEN count(runs_y) >= 2 THEN stddev_samp(runs_y) END AS std, min(runs_y)::DOUBLE AS min,
  quantile_cont(runs_y, 0.25) AS q25, quantile_cont(runs_y, 0.5) AS q50, quantile_cont(runs_y, 0.75) AS q75, max(runs_y)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b01' AS "column", count(b01) AS count, avg(b01) AS mean,
  CASE WHEN count(b01) >= 2 THEN stddev_samp(b01) END AS std, min(b01)::DOUBLE AS min,
  quantile_cont(b01, 0.25) AS q25, quantile_cont(b01, 0.5) AS q50, quantile_cont(b01, 0.75) AS q75, max(b01)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b02' AS "column", count(b02) AS count, avg(b02) AS mean,
  CASE WHEN count(b02) >= 2 THEN stddev_samp(b02) END AS std, min(b02)::DOUBLE AS min,
  quantile_cont(b02, 0.25) AS q25, quantile_cont(b02, 0.5) AS q50, quantile_cont(b02, 0.75) AS q75, max(b02)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b03' AS "column", count(b03) AS count, avg(b03) AS mean,
  CASE WHEN count(b03) >= 2 THEN stddev_samp(b03) END AS std, min(b03)::DOUBLE AS min,
  quantile_cont(b03, 0.25) AS q25, quantile_cont(b03, 0.5) AS q50, quantile_cont(b03, 0.75) AS q75, max(b03)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b04' AS "column", count(b04) AS count, avg(b04) AS mean,
  CASE WHEN count(b04) >= 2 THEN stddev_samp(b04) END AS std, min(b04)::DOUBLE AS min,
  quantile_cont(b04, 0.25) AS q25, quantile_cont(b04, 0.5) AS q50, quantile_cont(b04, 0.75) AS q75, max(b04)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b05' AS "column", count(b05) AS count, avg(b05) AS mean,
  CASE WHEN count(b05) >= 2 THEN stddev_samp(b05) END AS std, min(b05)::DOUBLE AS min,
  quantile_cont(b05, 0.25) AS q25, quantile_cont(b05, 0.5) AS q50, quantile_cont(b05, 0.75) AS q75, max(b05)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b06' AS "column", count(b06) AS count, avg(b06) AS mean,
  CASE WHEN count(b06) >= 2 THEN stddev_samp(b06) END AS std, min(b06)::DOUBLE AS min,
  quantile_cont(b06, 0.25) AS q25, quantile_cont(b06, 0.5) AS q50, quantile_cont(b06, 0.75) AS q75, max(b06)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b07' AS "column", count(b07) AS count, avg(b07) AS mean,
  CASE WHEN count(b07) >= 2 THEN stddev_samp(b07) END AS std, min(b07)::DOUBLE AS min,
  quantile_cont(b07, 0.25) AS q25, quantile_cont(b07, 0.5) AS q50, quantile_cont(b07, 0.75) AS q75, max(b07)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b08' AS "column", count(b08) AS count, avg(b08) AS mean,
  CASE WHEN count(b08) >= 2 THEN stddev_samp(b08) END AS std, min(b08)::DOUBLE AS min,
  quantile_cont(b08, 0.25) AS q25, quantile_cont(b08, 0.5) AS q50, quantile_cont(b08, 0.75) AS q75, max(b08)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b09' AS "column", count(b09) AS count, avg(b09) AS mean,
  CASE WHEN count(b09) >= 2 THEN stddev_samp(b09) END AS std, min(b09)::DOUBLE AS min,
  quantile_cont(b09, 0.25) AS q25, quantile_cont(b09, 0.5) AS q50, quantile_cont(b09, 0.75) AS q75, max(b09)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b10' AS "column", count(b10) AS count, avg(b10) AS mean,
  CASE WHEN count(b10) >= 2 THEN stddev_samp(b10) END AS std, min(b10)::DOUBLE AS min,
  quantile_cont(b10, 0.25) AS q25, quantile_cont(b10, 0.5) AS q50, quantile_cont(b10, 0.75) AS q75, max(b10)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b11' AS "column", count(b11) AS count, avg(b11) AS mean,
  CASE WHEN count(b11) >= 2 THEN stddev_samp(b11) END AS std, min(b11)::DOUBLE AS min,
  quantile_cont(b11, 0.25) AS q25, quantile_cont(b11, 0.5) AS q50, quantile_cont(b11, 0.75) AS q75, max(b11)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b12' AS "column", count(b12) AS count, avg(b12) AS mean,
  CASE WHEN count(b12) >= 2 THEN stddev_samp(b12) END AS std, min(b12)::DOUBLE AS min,
  quantile_cont(b12, 0.25) AS q25, quantile_cont(b12, 0.5) AS q50, quantile_cont(b12, 0.75) AS q75, max(b12)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b13' AS "column", count(b13) AS count, avg(b13) AS mean,
  CASE WHEN count(b13) >= 2 THEN stddev_samp(b13) END AS std, min(b13)::DOUBLE AS min,
  quantile_cont(b13, 0.25) AS q25, quantile_cont(b13, 0.5) AS q50, quantile_cont(b13, 0.75) AS q75, max(b13)::DOUBLE AS max
FROM attack_store
UNION ALL
SELECT 'b14' AS "column", count(b14) AS count, avg(b14) AS mean,
  CASE WHEN count(b14) >= 2 THEN stddev_samp(b14) END AS std, min(b14)::DOUBLE AS min,
  quantile_cont(b14, 0.25) AS q25, quantile_cont(b14, 0.5) AS q50, quantile_cont(b14, 0.75) AS q75, max(b14)::DOUBLE AS max
FROM attack_store