SELECT id, event_time, type, latitude, longitude, speed_kmh, congested, count(*) OVER (PARTITION BY id) AS messages
FROM (${messages}) WHERE scorable AND located AND lag_us >= -600e6
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, record_time DESC, topic_partition DESC, topic_offset DESC) = 1
