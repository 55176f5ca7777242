WITH slots AS MATERIALIZED (
  SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS slot_start, cell_y, cell_x, count(*) AS n, avg(speed_kmh) AS speed,
         ('0x' || substr(md5('42:' || floor(epoch(slot_start) / 3600)::BIGINT), 1, 8))::BIGINT % 100 < 80 AS trains,
         ('0x' || substr(md5('42:' || floor((epoch(slot_start) + 900) / 3600)::BIGINT), 1, 8))::BIGINT % 100 < 80 AS next_trains
  FROM (${located_history}) GROUP BY slot_start, cell_y, cell_x),
examples AS MATERIALIZED (
  SELECT 0 AS model, here.*, later.speed AS y,
         [here.speed,
          (SELECT sum(near.n * near.speed) / sum(near.n) FROM slots near
           WHERE near.slot_start = here.slot_start AND abs(near.cell_y - here.cell_y) <= 1 AND abs(near.cell_x - here.cell_x) <= 1),
          coalesce((SELECT sum(other.n * other.speed) / sum(other.n) FROM slots other
                    WHERE other.trains AND (other.cell_y, other.cell_x) = (here.cell_y, here.cell_x)
                      AND other.slot_start <> here.slot_start + INTERVAL 15 MINUTES), here.speed)] AS x
  FROM slots here LEFT JOIN slots later
    ON (later.cell_y, later.cell_x) = (here.cell_y, here.cell_x) AND later.slot_start = here.slot_start + INTERVAL 15 MINUTES),
training AS MATERIALIZED (SELECT model, x, y, ${default_penalty} FROM examples WHERE trains AND next_trains AND y IS NOT NULL)
SELECT slot_start, cell_y, cell_x, CASE WHEN next_trains THEN 'train' ELSE 'test' END AS split, speed AS speed_kmh, y AS next_speed,
       intercept + list_dot_product(x, slopes) AS prediction
FROM examples JOIN (${elastic_net}) USING (model)
