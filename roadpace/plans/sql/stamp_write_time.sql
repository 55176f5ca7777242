SELECT topic_partition, topic_offset, time_bucket(INTERVAL 1 SECOND, record_time) AS point_time, epoch_ms(point_time) AS time_ms,
       row_number() OVER (PARTITION BY point_time ORDER BY record_time DESC, topic_partition DESC, topic_offset DESC) > 1 AS overwritten
FROM (${messages}) WHERE scorable
