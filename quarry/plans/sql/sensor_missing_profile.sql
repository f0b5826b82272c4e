-- Per-user counts of readings, missing locations and low-battery readings.
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM sensor_minutes ORDER BY reading_id
)
SELECT uuid, count(*) AS readings,
  count(*) FILTER (WHERE raw_latitude IS NULL OR isnan(raw_latitude)) AS missing_latitude,
  count(*) FILTER (WHERE battery_level < 0.2) AS low_battery,
  count(*) FILTER (WHERE battery_level < 0.2 AND (raw_latitude IS NULL OR isnan(raw_latitude))) AS low_battery_missing,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY uuid
