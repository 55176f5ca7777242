WITH slotted AS MATERIALIZED (${wide_slots})
SELECT * FROM (${wide_ridge})
