WITH RECURSIVE readings AS MATERIALIZED (
  SELECT id, congested, floor(epoch(event_time) / 300)::BIGINT AS slot, floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x
  FROM (${located_history})),
blocks AS MATERIALIZED (
  SELECT slot, y, x, row_number() OVER (ORDER BY slot, y, x) AS node FROM readings GROUP BY slot, y, x HAVING avg(congested) > 0.5),
touching AS MATERIALIZED (
  SELECT a.node AS a, b.node AS b
  FROM blocks a, unnest([-1, 0, 1]) steps(step) JOIN blocks b ON b.slot = a.slot + step
  WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
reached(node, origin) AS (SELECT node, node FROM blocks UNION SELECT b, origin FROM reached JOIN touching ON a = node WHERE origin < b),
jams AS (SELECT node, min(origin) AS jam FROM reached GROUP BY node)
SELECT make_timestamp(min(slot) * 300000000) AS start_time, arg_min(y, node) AS grid_y, arg_min(x, node) AS grid_x,
       make_timestamp((max(slot) + 1) * 300000000) AS end_time,
       count(DISTINCT node) AS blocks, count(*) AS readings, count(DISTINCT id) AS vehicles
FROM readings JOIN blocks USING (slot, y, x) JOIN jams USING (node) GROUP BY jam
