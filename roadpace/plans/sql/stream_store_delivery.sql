WITH scored AS (SELECT * FROM (${messages}) WHERE NOT regexp_matches(id, '[\\\x00-\x1f\x7f]')),
named AS (
  SELECT id AS vehicle, event_time AS point_time, epoch_ms(event_time) / 1000 AS timestamp,
         CASE WHEN regexp_full_match(COLUMNS('^(id|type)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(COLUMNS('^(id|type)$') AS DOUBLE))
              THEN try_cast(COLUMNS('^(id|type)$') AS DOUBLE) END AS '\1',
         ${measures}, prediction
  FROM (${hourly_scores}))
SELECT DISTINCT * FROM named
