WITH readings AS MATERIALIZED (${located_history}),
training AS (
  SELECT count(*) AS n,
         CASE WHEN min(latitude) < max(latitude) THEN stddev_samp(latitude) END AS north,
         CASE WHEN min(longitude) < max(longitude) THEN stddev_samp(longitude) END AS east
  FROM readings WHERE split = 'train' HAVING n > 0)
SELECT row_id, split, slot::INT AS slot, value, coalesce(value / nullif(deviation, 0), 0) AS scaled
FROM (SELECT row_id, split, unnest([0, 1]) AS slot, unnest([latitude, longitude]) AS value, unnest([north, east]) AS deviation
      FROM readings, training
      UNION ALL
      SELECT row_id, split, slot + 2, 1, sqrt(frequency * (n - frequency) / (n * greatest(n - 1, 1)))
      FROM (${wide_slots}), training)
