WITH scored AS (${messages})
SELECT topic_partition, topic_offset, prediction FROM (${per_second_scores})
