WITH raw AS (${raw_messages})
SELECT *, epoch_us(record_time) - epoch_us(event_time) AS lag_us FROM (${typed})
