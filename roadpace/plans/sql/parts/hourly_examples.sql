WITH readings AS (${complete_history}) SELECT * FROM (${hourly})
