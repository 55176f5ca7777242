SELECT id, event_time, type, ${measures},
       CASE WHEN count(file_id) OVER reading = 0 THEN 'kept' WHEN count(row_id) OVER reading = 0 THEN 'inserted' ELSE 'updated' END AS origin
FROM (SELECT * FROM (${history}) UNION ALL BY NAME SELECT * FROM (${lines}))
WHERE complete
WINDOW reading AS (PARTITION BY id, event_time)
QUALIFY row_number() OVER (reading ORDER BY file_id DESC NULLS LAST, line_no DESC, row_id DESC) = 1
