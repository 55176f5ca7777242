SELECT topic_partition, topic_offset, make_timestamp(epoch_us(timestamp)) AS record_time,
       octet_length(value)::BIGINT AS body_bytes, try(decode(value)) AS text
FROM topic_messages
