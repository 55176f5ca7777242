SELECT topic_partition, topic_offset, well_formed,
       nullif(COLUMNS(* EXCLUDE (topic_partition, topic_offset, record_time, body_bytes, well_formed)), '') AS '\0'
FROM (${raw_messages})
