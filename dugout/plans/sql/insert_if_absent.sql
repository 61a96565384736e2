-- Attack store keys plus the earliest load of every game-log key they lack.
WITH batch AS (
  SELECT team, game_id, game_date, spID FROM (
    SELECT *, row_number() OVER (PARTITION BY team, game_id ORDER BY loaded_at) AS rn FROM box_score) WHERE rn = 1
)
SELECT team, game_id, game_date, spID FROM attack_store
UNION ALL
SELECT b.* FROM batch b ANTI JOIN attack_store a ON a.team = b.team AND a.game_id = b.game_id
