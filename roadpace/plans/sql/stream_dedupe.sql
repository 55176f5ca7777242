SELECT DISTINCT id, event_time, type, latitude, longitude, speed_kmh FROM (${messages}) WHERE scorable
