SELECT ${feature_names}[place] AS feature, (place - 1)::INT AS slot, count(*) AS n, avg(value) AS mean,
       CASE WHEN min(value) < max(value) THEN stddev_samp(value) ELSE 0 END AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM (SELECT unnest(x) AS value, generate_subscripts(x, 1) AS place FROM (${per_second_examples}) WHERE split = 'train')
GROUP BY place
