WITH sizes AS (
  SELECT count(DISTINCT id) AS ids, count(DISTINCT type) AS types FROM (${complete_history}) WHERE split = 'train')
SELECT unnest(['latitude', 'longitude', 'hour', 'id_num', 'type_num']) AS feature, unnest([0, 1, 2, 3, 4]) AS slot,
       unnest([NULL, NULL, NULL, ids, types]) AS dictionary_size,
       unnest(list_transform(scales, lambda scale: CASE WHEN scale > 0 THEN 1 / scale ELSE 0 END)) AS stddev,
       unnest(weights) AS weight, intercept
FROM (${hourly_model}), sizes
