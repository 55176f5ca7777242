SELECT row_id, ${measures}, congested, id_num, timestamp_num, type_num FROM (${per_second_examples})
