-- Item-based scores for the training user in row 3 (fourth-smallest user id).
WITH r AS (
  SELECT DISTINCT user_id, business_id, rating FROM user_business WHERE rating <> 0
), t AS (
  SELECT DISTINCT user_id, business_id, rating FROM test_user_business WHERE rating <> 0
), tu AS (
  SELECT DISTINCT user_id FROM test_user_business
), cand AS (
  SELECT range AS business_id FROM range(0, 100)
)
, target AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM r) ORDER BY user_id LIMIT 1 OFFSET 3),
o AS (SELECT * FROM r WHERE user_id <> (SELECT user_id FROM target)),
norms AS (SELECT business_id, sqrt(sum(rating * rating)) AS n FROM o GROUP BY business_id),
sim AS (
  SELECT c.business_id AS c, x.business_id AS x, sum(c.rating * x.rating) / (any_value(nc.n) * any_value(nx.n)) AS sim
  FROM o c JOIN o x ON c.user_id = x.user_id AND c.business_id < 100
  JOIN norms nc ON nc.business_id = c.business_id JOIN norms nx ON nx.business_id = x.business_id
  GROUP BY 1, 2
), s AS (
  SELECT sim.c AS business_id, sum(sim.sim * greatest(r.rating, 0)) AS score
  FROM sim JOIN r ON r.business_id = sim.x AND r.user_id = (SELECT user_id FROM target) GROUP BY 1
)
SELECT cand.business_id, coalesce(s.score, 0.0) AS score FROM cand LEFT JOIN s USING (business_id)
