-- The rows of `numbered` with the verdict that their `class_scores(example, class, score)` give.
SELECT *, (probability > 0.5)::INT AS prediction
FROM numbered JOIN (
  SELECT example, coalesce(sum(share) FILTER (class = 1), 0) / sum(share) AS probability
  FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY example)) AS share FROM class_scores)
  GROUP BY example) USING (example)
