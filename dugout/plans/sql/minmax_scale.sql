-- Attack features scaled to their range over the whole store.
SELECT team, game_id,
  CASE WHEN max(runs_x) OVER () <> min(runs_x) OVER () THEN (runs_x - min(runs_x) OVER ()) / (max(runs_x) OVER () - min(runs_x) OVER ()) END AS runs_x,
  CASE WHEN max(b01) OVER () <> min(b01) OVER () THEN (b01 - min(b01) OVER ()) / (max(b01) OVER () - min(b01) OVER ()) END AS b01,
  CASE WHEN max(b02) OVER () <> min(b02) OVER () THEN (b02 - min(b02) OVER ()) / (max(b02) OVER () - min(b02) OVER ()) END AS b02,
  CASE WHEN max(b03) OVER () <> min(b03) OVER () THEN (b03 - min(b03) OVER ()) / (max(b03) OVER () - min(b03) OVER ()) END AS b03,
  CASE WHEN max(b04) OVER () <> min(b04) OVER () THEN (b04 - min(b04) OVER ()) / (max(b04) OVER () - min(b04) OVER ()) END AS b04,
  CASE WHEN max(b05) OVER () <> min(b05) OVER () THEN (b05 - min(b05) OVER ()) / (max(b05) OVER () - min(b05) OVER ()) END AS b05,
  CASE WHEN max(b06) OVER () <> min(b06) OVER () THEN (b06 - min(b06) OVER ()) / (max(b06) OVER () - min(b06) OVER ()) END AS b06,
  CASE WHEN max(b07) OVER () <> min(b07) OVER () THEN (b07 - min(b07) OVER ()) / (max(b07) OVER () - min(b07) OVER ()) END AS b07,
  CASE WHEN max(b08) OVER () <> min(b08) OVER () THEN (b08 - min(b08) OVER ()) / (max(b08) OVER () - min(b08) OVER ()) END AS b08,
  CASE WHEN max(b09) OVER () <> min(b09) OVER () THEN (b09 - min(b09) OVER ()) / (max(b09) OVER () - min(b09) OVER ()) END AS b09,
  CASE WHEN max(b10) OVER () <> min(b10) OVER () THEN (b10 - min(b10) OVER ()) / (max(b10) OVER () - min(b10) OVER ()) END AS b10,
  CASE WHEN max(b11) OVER () <> min(b11) OVER () THEN (b11 - min(b11) OVER ()) / (max(b11) OVER () - min(b11) OVER ()) END AS b11,
  CASE WHEN max(b12) OVER () <> min(b12) OVER () THEN (b12 - min(b12) OVER ()) / (max(b12) OVER () - min(b12) OVER ()) END AS b12,
  CASE WHEN max(b13) OVER () <> min(b13) OVER () THEN (b13 - min(b13) OVER ()) / (max(b13) OVER () - min(b13) OVER ()) END AS b13,
  CASE WHEN max(b14) OVER () <> min(b14) OVER () THEN (b14 - min(b14) OVER ()) / (max(b14) OVER () - min(b14) OVER ()) END AS b14
FROM attack_store
