WITH training AS MATERIALIZED (
  SELECT model, x, speed_kmh AS y, ${default_penalty} FROM (${hourly_examples}) WHERE split = 'train')
SELECT * FROM (${elastic_net})
