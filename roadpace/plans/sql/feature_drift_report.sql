WITH cells AS MATERIALIZED (
  SELECT live, unnest(['latitude', 'longitude', 'speed_kmh', 'hour']) AS feature, unnest([latitude, longitude, speed_kmh, hour]) AS value
  FROM (SELECT *, false AS live FROM (${history}) UNION ALL BY NAME SELECT *, true AS live FROM (${messages}))
  WHERE complete AND located),
cuts AS MATERIALIZED (
  SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS points
  FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE NOT live GROUP BY feature)),
binned AS (SELECT live, feature, len(list_filter(points, lambda cut: cut < value)) AS bin FROM cells JOIN cuts USING (feature)),
counts AS (
  SELECT feature, bin, count(*) FILTER (NOT live) AS history_rows, count(*) FILTER (live) AS live_rows,
         (history_rows + 1) / sum(count(*) FILTER (NOT live) + 1) OVER (PARTITION BY feature) AS p,
         (live_rows + 1) / sum(count(*) FILTER (live) + 1) OVER (PARTITION BY feature) AS q
  FROM (SELECT feature, bin FROM cuts, range(10) bins(bin)) LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin)
SELECT feature, bin::INT AS bin, history_rows, live_rows, sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS psi FROM counts
