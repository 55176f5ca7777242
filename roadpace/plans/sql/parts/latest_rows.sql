-- Of the `candidates` with one id and instant, the one with the greatest row_id.
SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY row_id DESC) = 1
