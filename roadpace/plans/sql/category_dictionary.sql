WITH teaching AS (SELECT 0 AS model, * FROM (${complete_history}))
SELECT field, label, frequency, label_index FROM (${dictionary})
