WITH scored AS (${history})
SELECT row_id, speed_kmh, prediction FROM (${per_second_scores})
