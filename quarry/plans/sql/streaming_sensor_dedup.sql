-- Landed readings: one row per distinct reading, columns as delivered.
SELECT DISTINCT ON (reading_id) reading_id, uuid, ts, battery_level, battery_state, raw_latitude, raw_longitude, app_state, received_at
FROM sensor_minutes ORDER BY reading_id
