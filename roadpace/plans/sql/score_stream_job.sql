WITH scored AS (${messages})
SELECT topic_partition, topic_offset, record_time, event_time, id, type, ${measures}, prediction FROM (${per_second_scores})
