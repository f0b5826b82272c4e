-- People whose actual and perceived screen times are both valid.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
SELECT person_id, uuid, actual_average_screen_time, perceived_average_screen_time FROM people WHERE actual IS NOT NULL AND perceived IS NOT NULL
