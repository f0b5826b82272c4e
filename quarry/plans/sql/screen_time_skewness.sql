-- Adjusted sample skewness and its direction per feature.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
, m AS (
  SELECT feature, count(value) AS n, avg(value) AS mu, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature
), c AS (
  SELECT l.feature, any_value(m.n) AS n, any_value(m.lo) AS lo, any_value(m.hi) AS hi,
    avg(power(l.value - m.mu, 2)) AS m2, avg(power(l.value - m.mu, 3)) AS m3
  FROM long l JOIN m USING (feature) WHERE l.value IS NOT NULL GROUP BY l.feature
), s AS (
  SELECT m.feature, m.n,
    CASE WHEN m.n < 3 THEN NULL WHEN m.lo = m.hi THEN 0.0
      ELSE sqrt(m.n * (m.n - 1.0)) / (m.n - 2) * c.m3 / power(c.m2, 1.5) END AS skewness
  FROM m LEFT JOIN c USING (feature)
)
SELECT feature, n, skewness,
  CASE WHEN skewness > 0 THEN 'right' WHEN skewness < 0 THEN 'left' WHEN skewness = 0 THEN 'symmetric' END AS direction
FROM s
