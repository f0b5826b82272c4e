-- Every person and feature whose screen time is missing, with its spelling.
WITH raw AS (
  SELECT person_id, 'actual' AS feature, actual_average_screen_time AS v FROM individuals
  UNION ALL SELECT person_id, 'perceived', perceived_average_screen_time FROM individuals
)
SELECT person_id, feature,
  CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' ELSE 'sentinel' END AS spelling
FROM raw WHERE v IS NULL OR isnan(v) OR v = -1
