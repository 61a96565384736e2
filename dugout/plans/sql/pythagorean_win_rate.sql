-- Pythagorean win rate from stored runs scored and allowed.
SELECT a.team, a.game_id, a.runs_x AS s, d.runs_p_x AS a,
  CASE WHEN a.runs_x >= 0 AND d.runs_p_x >= 0 AND (a.runs_x > 0 OR d.runs_p_x > 0)
       THEN pow(a.runs_x, 1.83) / (pow(a.runs_x, 1.83) + pow(d.runs_p_x, 1.83)) END AS win_rate
FROM attack_store a JOIN defend_store d ON a.team = d.team AND a.game_id = d.game_id
