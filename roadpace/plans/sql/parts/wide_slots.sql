-- A row for each located observation and each of its four labels that training knows, with that label's slot.
WITH labelled AS MATERIALIZED (
  SELECT row_id, split, speed_kmh, unnest([0, 1, 2, 3]) AS category,
         unnest([id, type, hour::VARCHAR, cell_y || ':' || cell_x]) AS label
  FROM (${located_history})),
slots AS (
  SELECT category, label, count(*) AS frequency, row_number() OVER (ORDER BY category, count(*) DESC, label) - 1 AS slot
  FROM labelled WHERE split = 'train' GROUP BY category, label)
SELECT * FROM labelled JOIN slots USING (category, label)
