-- Each training user's dense 1,000-wide visit row.
WITH r AS (
  SELECT DISTINCT user_id, business_id, rating FROM user_business WHERE rating <> 0
), m AS (
  SELECT user_id, map_from_entries(list(struct_pack(k := business_id, v := rating))) AS cells FROM r GROUP BY user_id
)
SELECT user_id, list_transform(range(0, 1000), lambda i: coalesce(cells[i], 0)) AS ratings FROM m
