-- Game-log rows without any missing value.
SELECT * FROM box_score WHERE team IS NOT NULL AND game_id IS NOT NULL AND game_date IS NOT NULL AND spID IS NOT NULL AND runs IS NOT NULL AND runs_p IS NOT NULL AND b01 IS NOT NULL AND b02 IS NOT NULL AND b03 IS NOT NULL AND b04 IS NOT NULL AND b05 IS NOT NULL AND b06 IS NOT NULL AND b07 IS NOT NULL AND b08 IS NOT NULL AND b09 IS NOT NULL AND b10 IS NOT NULL AND b11 IS NOT NULL AND b12 IS NOT NULL AND b13 IS NOT NULL AND b14 IS NOT NULL AND s01_p IS NOT NULL AND s02_p IS NOT NULL AND s03_p IS NOT NULL AND s04_p IS NOT NULL AND s05_p IS NOT NULL AND s06_p IS NOT NULL AND s07_p IS NOT NULL AND s08_p IS NOT NULL AND s09_p IS NOT NULL AND s10_p IS NOT NULL AND s11_p IS NOT NULL AND s12_p IS NOT NULL AND s13_p IS NOT NULL AND s14_p IS NOT NULL AND s15_p IS NOT NULL AND s16_p IS NOT NULL AND loaded_at IS NOT NULL
