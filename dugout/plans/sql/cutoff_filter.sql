-- Game-log rows before 2023-01-01.
SELECT * FROM box_score WHERE game_date < DATE '2023-01-01'
