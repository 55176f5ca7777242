WITH scored AS (${history})
SELECT row_id, probability, prediction FROM (${multinomial_scores})
