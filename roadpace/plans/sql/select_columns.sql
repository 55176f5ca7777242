SELECT row_id, id, latitude, longitude FROM observations
