SELECT time_bucket(INTERVAL 2 SECONDS, record_time) AS window_start, count(*) AS messages, sum(congested)::BIGINT AS congested,
       avg(speed_kmh) AS mean_speed, min(speed_kmh) AS min_speed, max(speed_kmh) AS max_speed
FROM (${messages}) WHERE speed_kmh IS NOT NULL GROUP BY window_start
