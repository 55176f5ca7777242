SELECT id, count(*) AS messages, count(*) FILTER (lag_ms < -600000) AS future_dated, count(*) FILTER (lag_ms > 600000) AS stale,
       list_sort(list(lag_ms))[(count(*) + 1) // 2] AS median_lag_ms
FROM (SELECT id, (lag_us - (lag_us % 1000 + 1000) % 1000) // 1000 AS lag_ms FROM (${messages}))
WHERE id IS NOT NULL AND lag_ms IS NOT NULL GROUP BY id
