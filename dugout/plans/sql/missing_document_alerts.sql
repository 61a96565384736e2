WITH docs AS (
  SELECT game_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS d FROM boxscore_raw
), usable AS (
  SELECT game_id, min(fetched_at) AS landed FROM docs
  WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.teamInfo') = 'OBJECT'
    AND json_type(d, '$.home.teamStats') = 'OBJECT' AND json_type(d, '$.away.teamStats') = 'OBJECT'
  GROUP BY game_id
), finished AS (
  SELECT DISTINCT ON (game_id) game_id, game_date, regexp_replace(home_name, '^\s+|\s+$', '', 'g') AS home_name,
    pulled_at AS finished_at, pulled_at + INTERVAL 24 HOUR AS deadline
  FROM schedule WHERE status IN ('Final', 'Completed Early') ORDER BY game_id, pulled_at
), clock AS (
  SELECT greatest((SELECT max(pulled_at) FROM schedule), (SELECT max(fetched_at) FROM boxscore_raw)) AS now
)
SELECT f.* FROM finished f CROSS JOIN clock LEFT JOIN usable u USING (game_id)
WHERE deadline < now AND (landed IS NULL OR landed > deadline)
