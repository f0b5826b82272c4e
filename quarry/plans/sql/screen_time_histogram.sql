-- Thirty equal-width bins of each feature's valid values, empty bins included.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
, r AS (
  SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long WHERE value IS NOT NULL GROUP BY feature
), g AS (
  SELECT feature, lo, (hi - lo) / 30 AS w, b.bin FROM r, range(0, 30) AS b(bin)
), v AS (
  SELECT l.feature, (SELECT count(*) FROM range(0, 30) e(i) WHERE r.lo + e.i * ((r.hi - r.lo) / 30) <= l.value) - 1 AS bin
  FROM long l JOIN r USING (feature) WHERE l.value IS NOT NULL
)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
  (SELECT count(*) FROM v WHERE v.feature = g.feature AND v.bin = g.bin) AS n
FROM g
