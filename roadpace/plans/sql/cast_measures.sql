SELECT row_id, ${measures} FROM (${history})
