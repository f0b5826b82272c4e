-- User-based scores of every candidate for every held-out user.
WITH r AS (
  SELECT DISTINCT user_id, business_id, rating FROM user_business WHERE rating <> 0
), t AS (
  SELECT DISTINCT user_id, business_id, rating FROM test_user_business WHERE rating <> 0
), tu AS (
  SELECT DISTINCT user_id FROM test_user_business
), cand AS (
  SELECT range AS business_id FROM range(0, 100)
)
, te AS (SELECT * FROM t WHERE business_id >= 100), re AS (SELECT * FROM r WHERE business_id >= 100),
tn AS (SELECT user_id, sqrt(sum(rating * rating)) AS n FROM te GROUP BY user_id),
rn AS (SELECT user_id, sqrt(sum(rating * rating)) AS n FROM re GROUP BY user_id),
sim AS (
  SELECT te.user_id AS t_id, re.user_id AS u_id, sum(te.rating * re.rating) / (any_value(tn.n) * any_value(rn.n)) AS sim
  FROM te JOIN re USING (business_id) JOIN tn ON tn.user_id = te.user_id JOIN rn ON rn.user_id = re.user_id
  GROUP BY 1, 2
), s AS (
  SELECT sim.t_id AS user_id, r.business_id, sum(sim.sim * r.rating) AS score
  FROM sim JOIN r ON r.user_id = sim.u_id AND r.business_id < 100 GROUP BY 1, 2
)
SELECT tu.user_id, cand.business_id, coalesce(s.score, 0.0) AS score
FROM tu CROSS JOIN cand LEFT JOIN s ON s.user_id = tu.user_id AND s.business_id = cand.business_id
