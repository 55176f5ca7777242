SELECT row_id, fault, id, previous_row_id, gap_ms
FROM (${legs}), unnest(['position_jump', 'odometer_back']) faults(fault)
WHERE gap_ms <= 300000 AND CASE fault WHEN 'position_jump' THEN metres > 70 * gap_ms / 1000 ELSE odometer < previous_odometer END
