-- Rows inside widened 5th-95th percentile fences, column by column, label last.
WITH c0 AS (SELECT * FROM attack_store),
f1 AS (SELECT quantile_cont(runs_x, 0.05) AS lo, quantile_cont(runs_x, 0.95) AS hi FROM c0),
c1 AS (SELECT c0.* FROM c0, f1 WHERE runs_x BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f2 AS (SELECT quantile_cont(b01, 0.05) AS lo, quantile_cont(b01, 0.95) AS hi FROM c1),
c2 AS (SELECT c1.* FROM c1, f2 WHERE b01 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f3 AS (SELECT quantile_cont(b02, 0.05) AS lo, quantile_cont(b02, 0.95) AS hi FROM c2),
c3 AS (SELECT c2.* FROM c2, f3 WHERE b02 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f4 AS (SELECT quantile_cont(b03, 0.05) AS lo, quantile_cont(b03, 0.95) AS hi FROM c3),
c4 AS (SELECT c3.* FROM c3, f4 WHERE b03 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f5 AS (SELECT quantile_cont(b04, 0.05) AS lo, quantile_cont(b04, 0.95) AS hi FROM c4),
c5 AS (SELECT c4.* FROM c4, f5 WHERE b04 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f6 AS (SELECT quantile_cont(b05, 0.05) AS lo, quantile_cont(b05, 0.95) AS hi FROM c5),
c6 AS (SELECT c5.* FROM c5, f6 WHERE b05 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f7 AS (SELECT quantile_cont(b06, 0.05) AS lo, quantile_cont(b06, 0.95) AS hi FROM c6),
c7 AS (SELECT c6.* FROM c6, f7 WHERE b06 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f8 AS (SELECT quantile_cont(b07, 0.05) AS lo, quantile_cont(b07, 0.95) AS hi FROM c7),
c8 AS (SELECT c7.* FROM c7, f8 WHERE b07 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f9 AS (SELECT quantile_cont(b08, 0.05) AS lo, quantile_cont(b08, 0.95) AS hi FROM c8),
c9 AS (SELECT c8.* FROM c8, f9 WHERE b08 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f10 AS (SELECT quantile_cont(b09, 0.05) AS lo, quantile_cont(b09, 0.95) AS hi FROM c9),
c10 AS (SELECT c9.* FROM c9, f10 WHERE b09 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f11 AS (SELECT quantile_cont(b10, 0.05) AS lo, quantile_cont(b10, 0.95) AS hi FROM c10),
c11 AS (SELECT c10.* FROM c10, f11 WHERE b10 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f12 AS (SELECT quantile_cont(b11, 0.05) AS lo, quantile_cont(b11, 0.95) AS hi FROM c11),
c12 AS (SELECT c11.* FROM c11, f12 WHERE b11 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f13 AS (SELECT quantile_cont(b12, 0.05) AS lo, quantile_cont(b12, 0.95) AS hi FROM c12),
c13 AS (SELECT c12.* FROM c12, f13 WHERE b12 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f14 AS (SELECT quantile_cont(b13, 0.05) AS lo, quantile_cont(b13, 0.95) AS hi FROM c13),
c14 AS (SELECT c13.* FROM c13, f14 WHERE b13 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f15 AS (SELECT quantile_cont(b14, 0.05) AS lo, quantile_cont(b14, 0.95) AS hi FROM c14),
c15 AS (SELECT c14.* FROM c14, f15 WHERE b14 BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)),
f16 AS (SELECT quantile_cont(runs_y, 0.05) AS lo, quantile_cont(runs_y, 0.95) AS hi FROM c15),
c16 AS (SELECT c15.* FROM c15, f16 WHERE runs_y BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo))
SELECT * FROM c16
