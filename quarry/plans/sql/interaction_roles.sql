-- Training and held-out cells with user and item roles.
WITH r AS (
  SELECT DISTINCT user_id, business_id, rating FROM user_business WHERE rating <> 0
), t AS (
  SELECT DISTINCT user_id, business_id, rating FROM test_user_business WHERE rating <> 0
), tu AS (
  SELECT DISTINCT user_id FROM test_user_business
), cand AS (
  SELECT range AS business_id FROM range(0, 100)
)
SELECT user_id, business_id, rating, 'train' AS user_role, CASE WHEN business_id < 100 THEN 'candidate' ELSE 'evidence' END AS item_role FROM r
UNION ALL
SELECT user_id, business_id, rating, 'test', CASE WHEN business_id < 100 THEN 'candidate' ELSE 'evidence' END FROM t
