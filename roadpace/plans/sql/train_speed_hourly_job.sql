WITH scored AS (SELECT * FROM (${complete_history}) WHERE split = 'test')
SELECT row_id, speed_kmh, prediction FROM (${hourly_scores})
