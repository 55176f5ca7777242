WITH readings AS (SELECT * FROM (${messages}) WHERE scorable AND located AND speed_kmh IS NOT NULL),
classified AS MATERIALIZED (${hourly})
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (prediction = 1 AND congested = 1) AS true_pos,
       count(*) FILTER (prediction = 1 AND congested = 0) AS false_pos,
       count(*) FILTER (prediction = 0 AND congested = 1) AS false_neg,
       count(*) FILTER (prediction = 0 AND congested = 0) AS true_neg,
       avg((prediction = congested)::INT) AS accuracy
FROM (${gaussian_verdicts}) GROUP BY hour_start
