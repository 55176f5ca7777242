WITH scored AS (${messages})
SELECT topic_partition, topic_offset, id, speed_kmh, prediction FROM (${hourly_scores})
