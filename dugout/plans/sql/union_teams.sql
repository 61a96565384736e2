-- Attack and defend rows in one table aligned by column name.
SELECT team, game_id, game_date, spID, runs_x, runs_y, b01, b02, b03, b04, b05, b06, b07, b08, b09, b10, b11, b12, b13, b14,
  NULL::DOUBLE AS runs_p_x, NULL::BIGINT AS runs_p_y, NULL::DOUBLE AS s01_p, NULL::DOUBLE AS s02_p, NULL::DOUBLE AS s03_p, NULL::DOUBLE AS s04_p, NULL::DOUBLE AS s05_p, NULL::DOUBLE AS s06_p, NULL::DOUBLE AS s07_p, NULL::DOUBLE AS s08_p, NULL::DOUBLE AS s09_p, NULL::DOUBLE AS s10_p, NULL::DOUBLE AS s11_p, NULL::DOUBLE AS s12_p, NULL::DOUBLE AS s13_p, NULL::DOUBLE AS s14_p, NULL::DOUBLE AS s15_p, NULL::DOUBLE AS s16_p
FROM attack_store
UNION ALL
SELECT team, game_id, game_date, spID, NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
  runs_p_x, runs_p_y, s01_p, s02_p, s03_p, s04_p, s05_p, s06_p, s07_p, s08_p, s09_p, s10_p, s11_p, s12_p, s13_p, s14_p, s15_p, s16_p
FROM defend_store
