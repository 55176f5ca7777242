WITH originals AS MATERIALIZED (${messages}),
replacements AS MATERIALIZED (
  SELECT DISTINCT topic_partition, topic_offset, m.timestamp, r.value
  FROM repaired_bodies r JOIN topic_messages m USING (topic_partition, topic_offset)
  ANTI JOIN (SELECT * FROM originals WHERE scorable) USING (topic_partition, topic_offset)),
scored AS MATERIALIZED (
  SELECT *, false AS repaired FROM originals
  UNION ALL SELECT *, true FROM (WITH topic_messages AS (SELECT * FROM replacements) SELECT * FROM (${messages})))
SELECT id AS vehicle, event_time AS point_time, topic_partition, topic_offset, speed_kmh, prediction, repaired
FROM (${per_second_scores})
QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY record_time DESC, topic_partition DESC, topic_offset DESC) = 1
