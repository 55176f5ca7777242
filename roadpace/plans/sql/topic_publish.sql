SELECT file_id, line_no, TIMESTAMP '2025-01-06 00:00:00' AS record_time, coalesce(COLUMNS(* EXCLUDE (file_id, line_no)), '') AS '\0'
FROM (${raw_lines})
