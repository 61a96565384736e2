-- First and last fetch of each game's box score document.
SELECT game_id, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  arg_min(home_name, fetched_at) AS first_home_name, arg_max(home_name, fetched_at) AS last_home_name
FROM boxscore_raw GROUP BY game_id
