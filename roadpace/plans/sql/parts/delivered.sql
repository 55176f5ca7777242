SELECT DISTINCT vehicle, make_timestamp(epoch_us(point_time) - (epoch_us(point_time) % 1000 + 1000) % 1000) AS point_time,
       * EXCLUDE (write_id, vehicle, point_time)
FROM (${acceptable}) WHERE NOT regexp_matches(vehicle, '[\\\x00-\x1f\x7f]')
