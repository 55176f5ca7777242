WITH scored AS (SELECT * FROM (${messages}) WHERE located)
SELECT topic_partition, topic_offset, id, probability, prediction FROM (${multinomial_scores})
