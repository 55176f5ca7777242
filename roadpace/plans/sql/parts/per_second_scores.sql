-- The scorable rows of `scored` with the per-second speed model's prediction.
WITH readings AS (SELECT * FROM scored WHERE scorable)
SELECT r.*, intercept + list_dot_product(x, slopes) AS prediction FROM (${per_second}) r JOIN (${per_second_model}) USING (model)
