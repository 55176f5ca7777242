WITH scored AS (SELECT * FROM (${complete_history}) WHERE split = 'test')
SELECT row_id, congested, probability, prediction FROM (${multinomial_scores})
