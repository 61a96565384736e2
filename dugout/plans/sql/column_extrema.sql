-- Per game date, min and max of each attack feature and the date's row count.
SELECT game_date, 'runs_x' AS "column", min(runs_x) AS min, max(runs_x) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b01' AS "column", min(b01) AS min, max(b01) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b02' AS "column", min(b02) AS min, max(b02) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b03' AS "column", min(b03) AS min, max(b03) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b04' AS "column", min(b04) AS min, max(b04) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b05' AS "column", min(b05) AS min, max(b05) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b06' AS "column", min(b06) AS min, max(b06) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b07' AS "column", min(b07) AS min, max(b07) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b08' AS "column", min(b08) AS min, max(b08) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b09' AS "column", min(b09) AS min, max(b09) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b10' AS "column", min(b10) AS min, max(b10) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b11' AS "column", min(b11) AS min, max(b11) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b12' AS "column", min(b12) AS min, max(b12) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b13' AS "column", min(b13) AS min, max(b13) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date
UNION ALL
SELECT game_date, 'b14' AS "column", min(b14) AS min, max(b14) AS max, count(*) AS rows
FROM attack_store GROUP BY game_date