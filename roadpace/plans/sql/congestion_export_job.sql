WITH readings AS (SELECT * FROM (${messages}) WHERE scorable),
classified AS (${hourly})
SELECT topic_partition, topic_offset, probability, prediction FROM (${gaussian_verdicts})
