-- The rows of `readings` with the per-second features as `x`.
WITH teaching AS (SELECT 0 AS model, * FROM (${complete_history})), subjects AS (SELECT 0 AS model, * FROM readings)
SELECT *, per_second AS x FROM (${indexed})
