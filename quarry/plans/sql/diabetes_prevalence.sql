-- Diabetes prevalence of the strata join by race, sex and age band.
WITH resp_raw AS (
  SELECT DISTINCT ON (resp_id) * FROM nhis_persons ORDER BY resp_id
), resp_num AS (
  SELECT resp_id, srvy_yr, dibev1, age_p, mracbpi2, hispan_i,
    CASE WHEN regexp_full_match(trim(sex), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(sex) AS DOUBLE) END AS sex_n,
    CASE WHEN regexp_full_match(trim(mracbpi2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(mracbpi2) AS DOUBLE) END AS race_n,
    CASE WHEN regexp_full_match(trim(hispan_i), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(hispan_i) AS DOUBLE) END AS hisp_n,
    CASE WHEN regexp_full_match(trim(age_p), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age_p) AS DOUBLE) END AS age_n,
    CASE WHEN regexp_full_match(trim(dibev1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(dibev1) AS DOUBLE) END AS dib_n
  FROM resp_raw
), resp AS (
  SELECT resp_id, srvy_yr, dibev1, age_p, mracbpi2, hispan_i, dib_n,
    CAST(sex_n AS FLOAT) AS sex,
    CASE
      WHEN race_n = 1 AND hisp_n = 12 THEN 1.0
      WHEN race_n = 2 AND hisp_n = 12 THEN 2.0
      WHEN race_n IN (6, 7, 12) AND hisp_n = 12 THEN 3.0
      WHEN race_n = 3 AND hisp_n = 12 THEN 4.0
      WHEN race_n IN (1, 2, 3, 6, 7, 12, 16, 17) AND hisp_n IS NOT NULL AND hisp_n <> 12 THEN 5.0
      ELSE 6.0 END AS _imprace,
    CASE
      WHEN age_n BETWEEN 18 AND 24 THEN 1.0
      WHEN age_n BETWEEN 80 AND 99 THEN 13.0
      WHEN age_n BETWEEN 25 AND 79 AND (age_n - 25) - 5 * floor((age_n - 25) / 5) <= 4 THEN 2.0 + floor((age_n - 25) / 5)
      ELSE 14.0 END AS _ageg5yr
  FROM resp_num
), rec AS (
  SELECT DISTINCT ON (seqno) * FROM brfss_weights ORDER BY seqno
)
, joined AS (
  SELECT r.sex, r._imprace, r._ageg5yr, r.dib_n FROM rec b JOIN resp r
    ON b.sex = r.sex AND b._ageg5yr = r._ageg5yr AND b._imprace = r._imprace
), long AS (
  SELECT '_imprace' AS dimension, _imprace AS value, dib_n FROM joined
  UNION ALL SELECT 'sex', CAST(sex AS DOUBLE), dib_n FROM joined
  UNION ALL SELECT '_ageg5yr', _ageg5yr, dib_n FROM joined
)
SELECT dimension, value, count(*) AS rows, count(*) FILTER (WHERE dib_n = 1) AS cases,
  100.0 * count(*) FILTER (WHERE dib_n = 1) / count(*) AS prevalence
FROM long GROUP BY dimension, value
