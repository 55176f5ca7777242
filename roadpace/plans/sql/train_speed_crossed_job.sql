WITH labelled AS MATERIALIZED (
  SELECT row_id, split, speed_kmh, unnest(range(6)) AS category,
         unnest([[id], [type], [clock], [cell], [cell, clock], [type, clock]]) AS label
  FROM (SELECT *, hour::VARCHAR AS clock, cell_y || ':' || cell_x AS cell FROM (${located_history}))),
slotted AS MATERIALIZED (
  SELECT * FROM labelled
  JOIN (SELECT category, label, row_number() OVER () AS slot FROM labelled WHERE split = 'train' GROUP BY category, label)
  USING (category, label))
SELECT * FROM (${wide_ridge})
