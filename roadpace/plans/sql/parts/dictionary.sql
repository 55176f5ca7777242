-- The dictionaries that the rows of `teaching` give, separately for each `model`.
SELECT model, field, label, count(*) AS frequency,
       row_number() OVER (PARTITION BY model, field ORDER BY count(*) DESC, label) - 1 AS label_index
FROM (SELECT model, unnest(['id', 'timestamp', 'type']) AS field, unnest([id, event_second, type]) AS label FROM teaching)
GROUP BY model, field, label
