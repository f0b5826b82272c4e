-- Missing perceived time against intense use with counts expected under independence.
WITH people AS (
  SELECT *,
    CASE WHEN actual_average_screen_time IS NULL OR isnan(actual_average_screen_time) OR actual_average_screen_time = -1 THEN NULL ELSE actual_average_screen_time END AS actual,
    CASE WHEN perceived_average_screen_time IS NULL OR isnan(perceived_average_screen_time) OR perceived_average_screen_time = -1 THEN NULL ELSE perceived_average_screen_time END AS perceived
  FROM individuals
), long AS (
  SELECT person_id, 'actual' AS feature, actual AS value FROM people
  UNION ALL SELECT person_id, 'perceived', perceived FROM people
)
, t AS (SELECT avg(actual) + stddev_samp(actual) AS threshold FROM people),
f AS (SELECT perceived IS NULL AS perceived_missing, actual >= threshold AS intense FROM people, t WHERE actual IS NOT NULL),
grid AS (SELECT a.perceived_missing, b.intense FROM (SELECT DISTINCT perceived_missing FROM f) a, (SELECT DISTINCT intense FROM f) b)
, c AS (SELECT g.perceived_missing, g.intense, (SELECT count(*) FROM f WHERE f.perceived_missing = g.perceived_missing AND f.intense = g.intense) AS n FROM grid g)
SELECT perceived_missing, intense, n,
  CAST(sum(n) OVER (PARTITION BY perceived_missing) AS DOUBLE) * sum(n) OVER (PARTITION BY intense) / sum(n) OVER () AS expected
FROM c
