SELECT topic_partition, topic_offset, record_time, body_bytes FROM (${envelopes})
