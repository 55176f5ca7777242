WITH observations AS MATERIALIZED (SELECT file_id || ':' || line_no AS row_id, * FROM (${raw_lines})),
scored AS MATERIALIZED (SELECT * FROM (${complete_history}) WHERE split = 'test')
SELECT s.file_id, s.line_no, s.id, s.event_time, s.speed_kmh, s.prediction AS predicted_speed,
       c.congested, c.probability, c.prediction AS predicted_congested
FROM (${per_second_scores}) s JOIN (${multinomial_scores}) c USING (row_id)
