SELECT row_id, event_time FROM (${history})
