-- The located history without copies, each reading beside its vehicle's previous one.
WITH candidates AS (${located_history})
SELECT *,
       lag(row_id) OVER timeline AS previous_row_id,
       lag(odometer) OVER timeline AS previous_odometer,
       lag(congested) OVER timeline AS previous_congested,
       epoch_ms(event_time) - epoch_ms(lag(event_time) OVER timeline) AS gap_ms,
       2 * 6371000 * asin(sqrt(
         sin(radians(latitude - lag(latitude) OVER timeline) / 2) ^ 2
         + cos(radians(latitude)) * cos(radians(lag(latitude) OVER timeline))
           * sin(radians(longitude - lag(longitude) OVER timeline) / 2) ^ 2)) AS metres
FROM (${latest_rows}) WINDOW timeline AS (PARTITION BY id ORDER BY event_time)
