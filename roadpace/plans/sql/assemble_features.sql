WITH readings AS (SELECT * FROM (${messages}) WHERE scorable)
SELECT topic_partition, topic_offset, latitude, longitude, x[3] AS timestamp_num, x[4] AS id_num, x[5] AS type_num
FROM (${per_second})
