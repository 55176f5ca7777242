WITH readings AS (${messages})
SELECT topic_partition, topic_offset, id_num, timestamp_num, type_num FROM (${per_second})
