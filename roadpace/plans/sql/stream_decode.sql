SELECT topic_partition, topic_offset, record_time, strftime(record_time, '%Y-%m-%d %H:%M:%S') AS datetime,
       event_time, id, type, ${measures}
FROM (${messages})
