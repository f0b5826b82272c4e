-- Thirty-bin histograms of valid actual times and of the median, mean and random fills (seed 42).
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
, st AS (SELECT quantile_cont(actual, 0.5) AS med, avg(actual) AS mean, min(actual) + 0.6394267984578837 * (max(actual) - min(actual)) AS rnd FROM people),
s AS (
  SELECT 'valid' AS series, actual AS value FROM people WHERE actual IS NOT NULL
  UNION ALL SELECT 'median', coalesce(actual, med) FROM people, st
  UNION ALL SELECT 'mean', coalesce(actual, mean) FROM people, st
  UNION ALL SELECT 'random', coalesce(actual, rnd) FROM people, st
), r AS (
  SELECT series, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM s WHERE value IS NOT NULL GROUP BY series
), g AS (
  SELECT series, lo, (hi - lo) / 30 AS w, b.bin FROM r, range(0, 30) AS b(bin)
), v AS (
  SELECT s.series, (SELECT count(*) FROM range(0, 30) e(i) WHERE r.lo + e.i * ((r.hi - r.lo) / 30) <= s.value) - 1 AS bin
  FROM s JOIN r USING (series) WHERE s.value IS NOT NULL
)
SELECT g.series, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
  (SELECT count(*) FROM v WHERE v.series = g.series AND v.bin = g.bin) AS n
FROM g
