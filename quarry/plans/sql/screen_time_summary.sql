-- Summary statistics of each feature's valid values.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
SELECT feature, count(value) AS n_valid, count(*) - count(value) AS n_missing,
  quantile_cont(value, 0.5) AS median, avg(value) AS mean, min(value) AS min, max(value) AS max, stddev_samp(value) AS sd
FROM long GROUP BY feature
