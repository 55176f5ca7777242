WITH teaching AS (SELECT 0 AS model, * FROM (${complete_history})),
entries AS MATERIALIZED (${dictionary}),
live AS (
  SELECT record_time::DATE AS record_date, unnest(['id', 'timestamp', 'type']) AS field, unnest([id, event_second, type]) AS label
  FROM (${messages}) WHERE scorable)
SELECT record_date, field, count(*) AS messages,
       count(*) FILTER (label_index IS NULL) AS unseen_messages,
       count(DISTINCT label) FILTER (label_index IS NULL) AS unseen_labels,
       coalesce(any_value(size), 0) AS dictionary_size
FROM live LEFT JOIN entries USING (field, label)
LEFT JOIN (SELECT field, count(*) AS size FROM entries GROUP BY field) USING (field)
GROUP BY record_date, field
