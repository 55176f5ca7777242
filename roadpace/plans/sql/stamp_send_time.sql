SELECT row_id, floor(epoch(event_time))::BIGINT AS ts FROM (${history})
