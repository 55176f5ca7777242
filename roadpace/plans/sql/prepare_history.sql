SELECT row_id, event_time, event_second, id, type, ${measures}, congested, complete FROM (${history})
