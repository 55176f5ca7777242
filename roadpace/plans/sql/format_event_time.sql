SELECT row_id, event_second, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS datetime FROM (${history})
