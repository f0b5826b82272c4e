-- Each user's next known latitude carried backward.
WITH r AS (
  SELECT DISTINCT ON (reading_id) uuid, reading_id, ts,
    CASE WHEN isnan(raw_latitude) THEN NULL ELSE raw_latitude END AS lat
  FROM sensor_minutes ORDER BY reading_id
), p AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts, reading_id) AS pos FROM r
), f AS (
  SELECT *,
    last_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
    first_value(lat IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bf,
    last_value(CASE WHEN lat IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    first_value(CASE WHEN lat IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bp
  FROM p
), g AS (
  SELECT uuid, reading_id, ts, lat AS raw_latitude, ff AS forward_fill, bf AS backward_fill,
    CASE WHEN lat IS NOT NULL THEN lat WHEN ff IS NULL THEN NULL WHEN bf IS NULL THEN ff
      ELSE ff + (bf - ff) * (pos - fp) / (bp - fp) END AS linear_fill
  FROM f
)
SELECT uuid, reading_id, ts, raw_latitude, backward_fill AS filled FROM g
