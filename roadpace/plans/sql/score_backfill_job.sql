WITH scored AS (${lines})
SELECT file_id, line_no, event_time::DATE AS event_date, id, speed_kmh, prediction FROM (${hourly_scores})
