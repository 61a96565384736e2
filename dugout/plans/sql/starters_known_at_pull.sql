WITH sides AS (
  SELECT DISTINCT game_id, pulled_at, side FROM schedule CROSS JOIN (VALUES ('home'), ('away')) s(side)
), announced AS (
  SELECT DISTINCT game_id, side, spID, announced_at FROM probable_starters
)
SELECT s.game_id, s.pulled_at, s.side, a.spID, a.announced_at
FROM sides s ASOF LEFT JOIN announced a
  ON s.game_id = a.game_id AND s.side = a.side AND s.pulled_at >= a.announced_at
