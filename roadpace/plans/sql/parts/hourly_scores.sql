-- The scorable rows of `scored` with the hourly speed model's prediction.
WITH readings AS (SELECT * FROM scored WHERE scorable)
SELECT r.*, intercept + list_dot_product(x, slopes) AS prediction FROM (${hourly}) r JOIN (${hourly_model}) USING (model)
