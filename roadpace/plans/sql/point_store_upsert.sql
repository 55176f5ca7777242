WITH offered AS (SELECT * FROM point_writes),
versions AS (
  SELECT * FROM (${acceptable}) UNION ALL BY NAME SELECT * EXCLUDE (located), NULL::BIGINT AS write_id FROM (${points}))
SELECT vehicle, point_time,
       arg_max(COLUMNS(* EXCLUDE (write_id, vehicle, point_time)), (write_id IS NOT NULL, coalesce(write_id, 0))) AS '\0',
       count(DISTINCT write_id) AS writes, bool_and(write_id IS NOT NULL) AS is_new
FROM versions GROUP BY vehicle, point_time
