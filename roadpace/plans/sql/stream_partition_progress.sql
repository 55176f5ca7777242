SELECT *, (epoch_us(max(reached) OVER ()) - epoch_us(reached)) // 1000 AS behind_ms,
       reached = min(reached) OVER () AS holds_watermark
FROM (SELECT topic_partition, max(topic_offset) AS last_offset, list_min(arg_max(record_time, topic_offset, 8)) AS reached
      FROM (${envelopes}) GROUP BY topic_partition)
