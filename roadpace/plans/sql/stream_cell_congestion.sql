SELECT time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(back) AS window_start, cell_y, cell_x,
       count(*) AS messages, sum(congested)::BIGINT AS congested, avg(speed_kmh) AS mean_speed
FROM (${messages}), unnest([0, 5]) starts(back)
WHERE located AND speed_kmh IS NOT NULL AND abs(lag_us) <= 600e6 GROUP BY window_start, cell_y, cell_x
