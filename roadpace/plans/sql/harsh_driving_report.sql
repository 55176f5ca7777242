SELECT id, event_time::DATE AS day, count(*) AS readings,
       coalesce(sum(metres / 1000) FILTER (gap_ms <= 300000 AND metres <= 70 * gap_ms / 1000), 0) AS km,
       count(*) FILTER (acceleration <= -2 AND coalesce(earlier > -2, true)) AS harsh_brakes,
       count(*) FILTER (acceleration >= 2 AND coalesce(earlier < 2, true)) AS harsh_starts,
       100 * (harsh_brakes + harsh_starts) / nullif(km, 0) AS per_100_km
FROM (SELECT *, CASE WHEN gap_ms <= 300000 THEN lag(acceleration) OVER (PARTITION BY id ORDER BY event_time) END AS earlier
      FROM (${legs}))
GROUP BY id, day
