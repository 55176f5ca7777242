WITH readings AS (
  SELECT NULL::DATE AS day, id, event_second, type FROM (${complete_history})
  UNION ALL
  SELECT record_time::DATE, id, event_second, type FROM (${messages}) WHERE complete),
firsts AS (
  SELECT field, label, day, count(*) AS on_that_day, sum(count(*)) OVER (PARTITION BY field, label)::BIGINT AS frequency
  FROM (SELECT day, unnest(['id', 'timestamp', 'type']) AS field, unnest([id, event_second, type]) AS label FROM readings)
  GROUP BY field, label, day
  QUALIFY row_number() OVER (PARTITION BY field, label ORDER BY day NULLS FIRST) = 1)
SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY day NULLS FIRST, on_that_day DESC, label) - 1 AS label_index,
       day AS added_on, frequency
FROM firsts
