latitude, longitude, speed_kmh, acceleration, distance, odometer, pos
