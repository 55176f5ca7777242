SELECT row_id, event_time, id, type, ${measures} FROM (${complete_history})
