-- Newest version of each model name.
SELECT model_name, file_id, inserted_time FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY inserted_time DESC, file_id DESC) AS rn FROM models)
WHERE rn = 1
