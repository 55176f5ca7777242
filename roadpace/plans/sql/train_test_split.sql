SELECT row_id, bucket, split FROM (${complete_history})
