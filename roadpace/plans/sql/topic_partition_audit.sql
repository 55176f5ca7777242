SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (stride > 1) AS gaps, coalesce(sum(stride - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (behind_us > 0) AS out_of_order, max(behind_us) // 1000 AS max_disorder_ms
FROM (SELECT *, topic_offset - lag(topic_offset) OVER log AS stride, epoch_us(max(record_time) OVER log) - epoch_us(record_time) AS behind_us
      FROM (${envelopes}) WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset))
GROUP BY topic_partition
