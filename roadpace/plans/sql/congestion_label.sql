SELECT row_id, speed_kmh, congested FROM (${history})
