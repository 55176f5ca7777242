-- One row per class and feature, with the feature's training range.
WITH cells AS (
  SELECT congested, unnest(x) AS value, generate_subscripts(x, 1) AS slot FROM (${per_second_examples}) WHERE split = 'train'),
ranges AS (SELECT slot, min(value) AS low, max(value) AS high FROM cells GROUP BY slot),
sums AS (
  SELECT congested, slot, low, high, count(*) AS class_rows,
         sum(CASE WHEN high > low THEN (value - low) / (high - low) ELSE 0.5 END) AS total
  FROM cells JOIN ranges USING (slot) GROUP BY ALL)
SELECT *,
       ln((class_rows + 1) / sum(class_rows + 1) OVER (PARTITION BY slot)) AS log_prior,
       ln((total + 1) / sum(total + 1) OVER (PARTITION BY congested)) AS log_theta
FROM sums
