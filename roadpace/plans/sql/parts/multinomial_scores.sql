-- The scorable rows of `scored` with the multinomial classifier's verdict.
WITH readings AS (SELECT * FROM scored WHERE scorable),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS example FROM (${per_second})),
class_scores AS (
  SELECT example, m.congested AS class,
         any_value(log_prior)
           + sum(log_theta * CASE WHEN high > low THEN greatest((x[slot] - low) / (high - low), 0) ELSE 0.5 END) AS score
  FROM numbered, (${multinomial_model}) m GROUP BY example, m.congested)
${verdicts}
