-- The rows of `raw` with their ten text fields typed, and the flags that say what they are fit for.
SELECT *,
       all_fields AND event_time IS NOT NULL AND latitude + longitude + speed_kmh IS NOT NULL AS complete,
       event_time IS NOT NULL AND id || type IS NOT NULL AND latitude + longitude IS NOT NULL AS scorable,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false) AS located,
       coalesce(speed_kmh < 15, false)::INT AS congested,
       strftime(event_time, '%m-%d-%Y %H:%M:%S') AS event_second,
       hour(event_time)::INT AS hour,
       try_cast(floor(latitude * 100) AS INT) AS cell_y,
       try_cast(floor(longitude * 100) AS INT) AS cell_x
FROM (
  SELECT * EXCLUDE (timestamp, id, type, latitude, longitude, speed_kmh, acceleration, distance, odometer, pos),
         len(list_filter([timestamp, id, type, latitude, longitude, speed_kmh, acceleration, distance, odometer, pos],
                         lambda text: text <> '')) = 10 AS all_fields,
         CASE WHEN regexp_full_match(timestamp,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
              THEN make_timestamp(epoch_us(try_cast(timestamp AS TIMESTAMPTZ))) END AS event_time,
         nullif(id, '') AS id,
         nullif(type, '') AS type,
         CASE WHEN regexp_full_match(COLUMNS('^(l.*itude|speed_kmh|acceleration|distance|odometer|pos)$'),
                                     ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(COLUMNS('^(l.*itude|speed_kmh|acceleration|distance|odometer|pos)$') AS DOUBLE))
              THEN try_cast(COLUMNS('^(l.*itude|speed_kmh|acceleration|distance|odometer|pos)$') AS DOUBLE) END AS '\1'
  FROM raw)
