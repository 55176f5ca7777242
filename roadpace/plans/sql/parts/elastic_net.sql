-- For each `model` in `training(model, x, y, strength, mix)`, the minimum by coordinate descent:
-- `weights` on the scaled features, `slopes` on the unscaled ones, and the `intercept`.
WITH RECURSIVE cells AS MATERIALIZED (
  SELECT model, example, unnest(x) AS value, generate_subscripts(x, 1) AS slot, y
  FROM (SELECT *, row_number() OVER () AS example FROM training)),
features AS MATERIALIZED (
  SELECT model, slot, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN 1 / stddev_samp(value) ELSE 0 END AS scale
  FROM cells GROUP BY ALL),
scaled AS MATERIALIZED (SELECT model, example, slot, value * scale AS z, y FROM cells JOIN features USING (model, slot)),
products AS (
  SELECT model, a.slot, b.slot AS other, covar_pop(a.z, b.z) AS product, covar_pop(a.z, a.y) AS target
  FROM scaled a JOIN scaled b USING (model, example) GROUP BY ALL),
labels AS MATERIALIZED (
  SELECT model, count(*) AS n, avg(y) AS mean_y, any_value(strength * mix) AS lasso, any_value(len(x)) AS width,
         CASE WHEN min(y) < max(y) THEN any_value(strength * (1 - mix)) / stddev_pop(y) ELSE 1 END AS ridge
  FROM training GROUP BY model),
equations AS MATERIALIZED (
  SELECT model, slot, list(product ORDER BY other) AS gram, any_value(target) AS target FROM products GROUP BY model, slot),
descent(model, step, weights, still) AS (
  SELECT model, 0, list_resize([0]::DOUBLE[], width, 0), 0 FROM labels
  UNION ALL
  SELECT model, step + 1, weights[:slot - 1] || [weight] || weights[slot + 1:],
         CASE WHEN abs(weight - weights[slot]) < 1e-12 THEN still + 1 ELSE 0 END
  FROM (SELECT d.*, slot, target - list_dot_product(gram, weights) + gram[slot] * weights[slot] AS pull,
               sign(pull) * greatest(abs(pull) - lasso, 0) / (gram[slot] + ridge) AS weight
        FROM descent d JOIN labels USING (model) JOIN equations e ON e.model = d.model AND slot = step % width + 1
        WHERE still < width))
SELECT model, n, mean_y, weights, scales,
       list_transform(weights, lambda w, i: w * scales[i]) AS slopes,
       mean_y - list_dot_product(means, slopes) AS intercept
FROM (SELECT model, arg_max(weights, step) AS weights FROM descent GROUP BY model)
JOIN (SELECT model, list(mean ORDER BY slot) AS means, list(scale ORDER BY slot) AS scales FROM features GROUP BY model) USING (model)
JOIN labels USING (model)
