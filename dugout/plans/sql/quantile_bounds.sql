-- Exact 5th and 95th percentiles of each game-log statistic and the widened fences.
SELECT 'runs' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(runs, 0.05) AS q05, quantile_cont(runs, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'runs_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(runs_p, 0.05) AS q05, quantile_cont(runs_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b01' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b01, 0.05) AS q05, quantile_cont(b01, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b02' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b02, 0.05) AS q05, quantile_cont(b02, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b03' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b03, 0.05) AS q05, quantile_cont(b03, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b04' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b04, 0.05) AS q05, quantile_cont(b04, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b05' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b05, 0.05) AS q05, quantile_cont(b05, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b06' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b06, 0.05) AS q05, quantile_cont(b06, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b07' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b07, 0.05) AS q05, quantile_cont(b07, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b08' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b08, 0.05) AS q05, quantile_cont(b08, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b09' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b09, 0.05) AS q05, quantile_cont(b09, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b10' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b10, 0.05) AS q05, quantile_cont(b10, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b11' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b11, 0.05) AS q05, quantile_cont(b11, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b12' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b12, 0.05) AS q05, quantile_cont(b12, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b13' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b13, 0.05) AS q05, quantile_cont(b13, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 'b14' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(b14, 0.05) AS q05, quantile_cont(b14, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's01_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s01_p, 0.05) AS q05, quantile_cont(s01_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's02_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s02_p, 0.05) AS q05, quantile_cont(s02_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's03_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s03_p, 0.05) AS q05, quantile_cont(s03_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's04_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s04_p, 0.05) AS q05, quantile_cont(s04_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's05_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s05_p, 0.05) AS q05, quantile_cont(s05_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's06_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s06_p, 0.05) AS q05, quantile_cont(s06_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's07_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s07_p, 0.05) AS q05, quantile_cont(s07_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's08_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s08_p, 0.05) AS q05, quantile_cont(s08_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's09_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s09_p, 0.05) AS q05, quantile_cont(s09_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's10_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s10_p, 0.05) AS q05, quantile_cont(s10_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's11_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s11_p, 0.05) AS q05, quantile_cont(s11_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's12_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s12_p, 0.05) AS q05, quantile_cont(s12_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's13_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s13_p, 0.05) AS q05, quantile_cont(s13_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's14_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s14_p, 0.05) AS q05, quantile_cont(s14_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's15_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s15_p, 0.05) AS q05, quantile_cont(s15_p, 0.95) AS q95 FROM box_score)
UNION ALL
SELECT 's16_p' AS "column", q05, q95, q05 - 1.5 * (q95 - q05) AS low, q95 + 1.5 * (q95 - q05) AS high
FROM (SELECT quantile_cont(s16_p, 0.05) AS q05, quantile_cont(s16_p, 0.95) AS q95 FROM box_score)