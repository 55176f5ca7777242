-- The normal equations of the rows in `slotted`, with the intercept as slot -1, solved by conjugate gradients.
WITH RECURSIVE terms AS MATERIALIZED (
  SELECT row_id, split, speed_kmh, slot FROM slotted
  UNION ALL
  SELECT row_id, split, speed_kmh, -1 FROM (${located_history})),
gram AS MATERIALIZED (
  SELECT a.slot, b.slot AS other, sum(a.speed_kmh) AS target,
         count(*)::DOUBLE + CASE WHEN a.slot = b.slot AND a.slot >= 0 THEN 10 ELSE 0 END AS product
  FROM terms a JOIN terms b USING (row_id) WHERE a.split = 'train' GROUP BY a.slot, b.slot),
descent(step, slot, diagonal, weight, residual, direction) AS (
  SELECT 0, slot, product, 0::DOUBLE, target, target / product FROM gram WHERE slot = other
  UNION ALL
  SELECT step + 1, slot, diagonal, weight + stride * direction, remaining,
         remaining / diagonal + direction * sum(remaining ^ 2 / diagonal) OVER () / misfit
  FROM (SELECT *, misfit / curvature AS stride, residual - stride * change AS remaining
        FROM (SELECT *, sum(residual ^ 2 / diagonal) OVER () AS misfit, sum(direction * change) OVER () AS curvature
              FROM descent
              JOIN (SELECT g.slot, sum(product * direction) AS change FROM gram g JOIN descent d ON d.slot = other GROUP BY g.slot)
              USING (slot))
        WHERE misfit > 1e-20))
SELECT row_id, speed_kmh, sum(weight) AS prediction
FROM terms JOIN (SELECT slot, arg_max(weight, step) AS weight FROM descent GROUP BY slot) USING (slot)
WHERE split = 'test' GROUP BY row_id, speed_kmh
