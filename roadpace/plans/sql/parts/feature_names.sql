['latitude', 'longitude', 'timestamp_num', 'id_num', 'type_num']
