SELECT day, row_number() OVER (PARTITION BY day ORDER BY vehicles DESC, readings DESC, cell_y, cell_x)::INT AS position,
       cell_y, cell_x, vehicles, readings
FROM (SELECT event_time::DATE AS day, cell_y, cell_x, count(DISTINCT id) AS vehicles, count(*) AS readings
      FROM (${located_history}) WHERE congested = 1 GROUP BY ALL)
QUALIFY position <= 10
