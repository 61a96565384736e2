-- Stored versions per model name.
SELECT model_name, count(*) AS versions, min(inserted_time) AS first_time, max(inserted_time) AS last_time
FROM models GROUP BY model_name
