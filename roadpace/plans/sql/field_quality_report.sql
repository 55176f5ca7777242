WITH sources AS (
  SELECT 'observations' AS source, * FROM observations
  UNION ALL BY NAME SELECT 'csv_lines' AS source, * FROM (${raw_lines})
  UNION ALL BY NAME SELECT 'topic_messages' AS source, * FROM (${raw_messages})),
raw AS (SELECT *, [timestamp, id, type, ${measures}] AS texts FROM sources),
cells AS (
  SELECT source, generate_subscripts(texts, 1) AS slot, coalesce(unnest(texts), '') = '' AS missing,
         unnest([event_time::VARCHAR, id, type] || [${measures}]::VARCHAR[]) IS NOT NULL AS valid
  FROM (${typed})),
fields AS (
  SELECT unnest(names) AS field, generate_subscripts(names, 1) AS slot
  FROM (SELECT ['timestamp', 'id', 'type', 'latitude', 'longitude', 'speed_kmh', 'acceleration', 'distance', 'odometer', 'pos'] AS names))
SELECT source, field, count(*) FILTER (missing) AS n_missing, count(*) FILTER (NOT missing AND NOT valid) AS n_invalid,
       count(*) FILTER (valid) AS n_valid
FROM (SELECT * FROM unnest(['observations', 'csv_lines', 'topic_messages']) names(source), fields)
LEFT JOIN cells USING (source, slot) GROUP BY source, field
