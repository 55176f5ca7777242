SELECT topic_partition, topic_offset, record_time,
       CASE WHEN coalesce(body_bytes, 0) = 0 THEN 'empty' WHEN NOT well_formed THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_time' WHEN id || type IS NULL THEN 'no_vehicle' ELSE 'bad_position' END AS reason,
       body_bytes
FROM (${messages}) WHERE NOT scorable
