-- The rows of `readings` with the hourly features as `x`.
WITH teaching AS (SELECT 0 AS model, * FROM (${complete_history}) WHERE split = 'train'),
subjects AS (SELECT 0 AS model, * FROM readings)
SELECT *, hourly AS x FROM (${indexed})
