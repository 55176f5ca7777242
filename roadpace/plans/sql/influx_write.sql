WITH offered AS (SELECT 0 AS write_id, * FROM stored_points)
${delivered}
