WITH examples AS MATERIALIZED (${per_second_examples}),
deviations AS (
  SELECT list(deviation ORDER BY slot) AS s
  FROM (SELECT slot, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation
        FROM (SELECT unnest(x) AS value, generate_subscripts(x, 1) AS slot FROM examples WHERE split = 'train') GROUP BY slot))
SELECT row_id, split, coalesce(x[1] / s[1], 0) AS z_latitude, coalesce(x[2] / s[2], 0) AS z_longitude,
       coalesce(x[3] / s[3], 0) AS z_timestamp, coalesce(x[4] / s[4], 0) AS z_id, coalesce(x[5] / s[5], 0) AS z_type
FROM examples, deviations
