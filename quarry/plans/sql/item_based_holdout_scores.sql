-- Item-based scores of every candidate for every held-out user.
WITH r AS (
  SELECT DISTINCT user_id, business_id, rating FROM user_business WHERE rating <> 0
), t AS (
  SELECT DISTINCT user_id, business_id, rating FROM test_user_business WHERE rating <> 0
), tu AS (
  SELECT DISTINCT user_id FROM test_user_business
), cand AS (
  SELECT range AS business_id FROM range(0, 100)
)
, norms AS (SELECT business_id, sqrt(sum(rating * rating)) AS n FROM r GROUP BY business_id),
isim AS (
  SELECT c.business_id AS candidate_id, e.business_id AS evidence_id, sum(c.rating * e.rating) / (nc.n * ne.n) AS similarity
  FROM r c JOIN r e ON c.user_id = e.user_id AND c.business_id < 100 AND e.business_id >= 100
  JOIN norms nc ON nc.business_id = c.business_id JOIN norms ne ON ne.business_id = e.business_id
  GROUP BY c.business_id, e.business_id, nc.n, ne.n
)
, s AS (
  SELECT t.user_id, isim.candidate_id AS business_id, sum(t.rating * isim.similarity) AS score
  FROM t JOIN isim ON isim.evidence_id = t.business_id GROUP BY 1, 2
)
SELECT tu.user_id, cand.business_id, coalesce(s.score, 0.0) AS score
FROM tu CROSS JOIN cand LEFT JOIN s ON s.user_id = tu.user_id AND s.business_id = cand.business_id
