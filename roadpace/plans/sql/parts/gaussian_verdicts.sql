-- The rows of `classified`, whose hourly features are `x`, with the Gaussian classifier's verdict.
WITH examples AS MATERIALIZED (${hourly_examples}),
cells AS (SELECT congested, unnest(x) AS value, generate_subscripts(x, 1) AS slot FROM examples WHERE split = 'train'),
scales AS (SELECT slot, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation FROM cells GROUP BY slot),
classes AS (
  SELECT congested AS class, slot, deviation, count(*) AS class_rows,
         avg(value / deviation) AS mean, var_pop(value / deviation) + 1e-9 AS variance
  FROM cells JOIN scales USING (slot) GROUP BY ALL),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS example FROM classified),
class_scores AS (
  SELECT example, class,
         ln(any_value(class_rows)) - coalesce(sum(ln(variance) + (x[slot] / deviation - mean) ^ 2 / variance), 0) / 2 AS score
  FROM numbered, classes GROUP BY example, class)
${verdicts}
