SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time),
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false) AS located
FROM stored_points
