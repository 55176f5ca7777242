-- The landed files' data lines as ten text fields.
WITH filled AS (
  SELECT file_id, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda text: nullif(CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END, '')) AS cells
  FROM csv_lines WHERE trim(line, ' ') <> ''),
headers AS (SELECT file_id, min(line_no) AS header_no, arg_min(cells, line_no) AS names FROM filled GROUP BY file_id)
SELECT file_id, line_no,
       cells[list_position(names, 'timestamp')] AS timestamp,
       cells[list_position(names, 'id')] AS id,
       cells[list_position(names, 'type')] AS type,
       cells[list_position(names, 'latitude')] AS latitude,
       cells[list_position(names, 'longitude')] AS longitude,
       cells[list_position(names, 'speed_kmh')] AS speed_kmh,
       cells[list_position(names, 'acceleration')] AS acceleration,
       cells[list_position(names, 'distance')] AS distance,
       cells[list_position(names, 'odometer')] AS odometer,
       cells[list_position(names, 'pos')] AS pos
FROM filled JOIN headers USING (file_id) WHERE line_no > header_no
