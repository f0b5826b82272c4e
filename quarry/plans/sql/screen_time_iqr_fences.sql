-- Exact quartiles and 1.5 IQR fences of each feature.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
, q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature)
SELECT feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
