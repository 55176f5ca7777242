WITH examples AS MATERIALIZED (SELECT x, speed_kmh AS y, bucket % 5 AS fold FROM (${hourly_examples}) WHERE split = 'train'),
trials AS MATERIALIZED (
  SELECT row_number() OVER () AS model, *
  FROM unnest([0.03, 0.3, 3]::DOUBLE[]) s(strength), unnest([0.2, 0.5, 0.8]::DOUBLE[]) m(mix), range(5) f(held_out)
  WHERE (SELECT count(DISTINCT fold) FROM examples) = 5),
training AS MATERIALIZED (SELECT model, x, y, strength, mix FROM trials JOIN examples ON fold <> held_out),
errors AS (
  SELECT strength, mix, held_out, sqrt(avg((intercept + list_dot_product(x, slopes) - y) ^ 2)) AS rmse
  FROM (${elastic_net}) JOIN trials USING (model) JOIN examples ON fold = held_out GROUP BY ALL)
SELECT strength, mix, avg(rmse) AS cv_rmse, row_number() OVER (ORDER BY round(avg(rmse), 12), strength, mix) = 1 AS best
FROM errors GROUP BY strength, mix
