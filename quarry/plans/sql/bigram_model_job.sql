-- Bigram counts and probabilities given the first word.
WITH t AS (
  SELECT line_id, regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM wiki_lines
), pos AS (
  SELECT line_id, tokens, unnest(range(0, len(tokens))) AS j FROM t
), follow AS (
  SELECT line_id, j, tokens[j + 1] AS w1,
    CASE WHEN j < len(tokens) - 1 AND j % 100 <> 99 THEN tokens[j + 2] END AS w2
  FROM pos
), counts AS (
  SELECT w1, w2, count(*) AS n FROM follow GROUP BY w1, w2
), model AS (
  SELECT w1, w2, n, n / sum(n) OVER (PARTITION BY w1) AS p FROM counts
)
SELECT w1, w2, n, p FROM model WHERE w2 IS NOT NULL
