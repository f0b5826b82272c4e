-- Users whose latitude is missing in every low-battery reading.
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM sensor_minutes ORDER BY reading_id
)
SELECT uuid, count(*) AS low_battery_minutes FROM r WHERE battery_level < 0.2 GROUP BY uuid
HAVING count(*) FILTER (WHERE raw_latitude IS NOT NULL AND NOT isnan(raw_latitude)) = 0
