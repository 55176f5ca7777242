WITH scored AS MATERIALIZED (SELECT * FROM (${complete_history}) WHERE split = 'test'),
commoner AS (SELECT (avg(congested) > 0.5)::INT AS prediction FROM (${complete_history}) WHERE split = 'train' HAVING count(*) > 0),
guesses AS (
  SELECT 'multinomial' AS model, congested, prediction FROM (${multinomial_scores})
  UNION ALL SELECT 'gaussian', congested, prediction FROM (${gaussian_scores})
  UNION ALL SELECT 'majority', congested, prediction FROM scored, commoner)
SELECT model,
       count(*) FILTER (prediction = 1 AND congested = 1) AS true_pos, count(*) FILTER (prediction = 1 AND congested = 0) AS false_pos,
       count(*) FILTER (prediction = 0 AND congested = 1) AS false_neg, count(*) FILTER (prediction = 0 AND congested = 0) AS true_neg,
       avg((prediction = congested)::INT) AS accuracy
FROM guesses GROUP BY model
