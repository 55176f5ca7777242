WITH scored AS (${history})
SELECT row_id, id, event_time, speed_kmh, prediction FROM (${per_second_scores})
