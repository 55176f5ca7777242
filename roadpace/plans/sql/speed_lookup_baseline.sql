WITH examples AS MATERIALIZED (${located_history}),
means AS (
  SELECT cell_y, cell_x, type, hour, grouping(cell_y, type, hour) AS coarseness, avg(speed_kmh) AS prediction, count(*) AS support
  FROM examples WHERE split = 'train' GROUP BY ROLLUP ((cell_y, cell_x), type, hour)
  HAVING support >= CASE WHEN coarseness = 7 THEN 1 ELSE 5 END)
SELECT row_id, speed_kmh, prediction,
       CASE coarseness WHEN 0 THEN 'cell_type_hour' WHEN 1 THEN 'cell_type' WHEN 3 THEN 'cell' ELSE 'all' END AS basis, support
FROM examples e JOIN means m
  ON coalesce(m.cell_y = e.cell_y AND m.cell_x = e.cell_x, true) AND coalesce(m.type = e.type, true) AND coalesce(m.hour = e.hour, true)
WHERE split = 'test' QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY coarseness) = 1
