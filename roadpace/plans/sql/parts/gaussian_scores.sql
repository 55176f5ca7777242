-- The test rows with the Gaussian classifier's verdict.
WITH classified AS (SELECT * FROM (${hourly_examples}) WHERE split = 'test') SELECT * FROM (${gaussian_verdicts})
