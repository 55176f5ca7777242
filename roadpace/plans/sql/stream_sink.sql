SELECT topic_partition, topic_offset, record_time::DATE AS record_date, id, speed_kmh FROM (${messages})
