SELECT threshold::INT AS threshold_kmh,
       count(*) FILTER (prediction < threshold AND speed_kmh < 15) AS true_pos,
       count(*) FILTER (prediction < threshold AND speed_kmh >= 15) AS false_pos,
       count(*) FILTER (prediction >= threshold AND speed_kmh < 15) AS false_neg,
       count(*) FILTER (prediction >= threshold AND speed_kmh >= 15) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS alarm_precision, true_pos / nullif(true_pos + false_neg, 0) AS alarm_recall
FROM range(61) thresholds(threshold) LEFT JOIN (${compared_points}) ON true GROUP BY threshold
