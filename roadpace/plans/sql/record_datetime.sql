SELECT topic_partition, topic_offset, strftime(record_time, '%Y-%m-%d %H:%M:%S') AS datetime FROM (${envelopes})
