SELECT *, prediction - speed_kmh AS error FROM (${points}) WHERE isfinite(speed_kmh) AND isfinite(prediction)
