-- Attack rows beside defend rows of the same team-game.
SELECT a.team, a.game_id, d.game_date, d.spID, a.runs_x, a.runs_y, d.runs_p_x, d.runs_p_y
FROM attack_store a JOIN defend_store d ON a.team = d.team AND a.game_id = d.game_id
