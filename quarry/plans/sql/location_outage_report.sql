WITH once AS (
    SELECT DISTINCT reading_id, uuid, ts, battery_level,
        raw_latitude IS NULL OR isnan(raw_latitude) AS missing
    FROM sensor_minutes
), marked AS (
    SELECT *,
        count(*) FILTER (NOT missing) OVER series AS run,
        lead(ts) OVER series AS next_ts
    FROM once
    WINDOW series AS (PARTITION BY uuid ORDER BY ts, reading_id)
)
SELECT uuid,
    arg_min(reading_id, (ts, reading_id)) AS first_reading_id,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS readings,
    count(*) FILTER (battery_level < 0.20) AS low_battery,
    nullif(max(coalesce(next_ts, 'infinity')), 'infinity') AS resumed_ts
FROM marked
WHERE missing
GROUP BY uuid, run
