-- Books flagged as density noise in some of the 20 subspaces or as IQR outliers in some feature.
WITH b AS (
  SELECT DISTINCT ON (book_id) * FROM books ORDER BY book_id
), parsed AS (
  SELECT book_id, type,
    CASE WHEN regexp_full_match(trim(replace(rating, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(rating, ',', '')) AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(replace(reviews, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(reviews, ',', '')) AS DOUBLE) END AS reviews,
    CASE WHEN regexp_full_match(trim(replace(number_of_pages, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(number_of_pages, ',', '')) AS DOUBLE) END AS number_of_pages,
    CASE WHEN regexp_full_match(trim(replace(price, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(price, ',', '')) AS DOUBLE) END AS price
  FROM b
), codes AS (
  SELECT type, CAST(row_number() OVER (ORDER BY min(book_id)) - 1 AS INTEGER) AS type_code,
    min(book_id) AS first_book_id, count(*) AS books
  FROM b WHERE type IS NOT NULL GROUP BY type
), feats AS (
  SELECT p.book_id, p.price, p.number_of_pages, p.rating, p.reviews, CAST(c.type_code AS DOUBLE) AS type_code
  FROM parsed p LEFT JOIN codes c USING (type)
), long AS (
  SELECT book_id, 'rating' AS feature, rating AS value FROM parsed
  UNION ALL SELECT book_id, 'reviews', reviews FROM parsed
  UNION ALL SELECT book_id, 'number_of_pages', number_of_pages FROM parsed
  UNION ALL SELECT book_id, 'price', price FROM parsed
), fences AS (
  SELECT feature, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower_fence,
    quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper_fence
  FROM long GROUP BY feature
)
,
pts_raw(subspace, d, book_id, x1, x2, x3) AS (
  SELECT 'price,number_of_pages' AS subspace, 2 AS d, book_id, price, number_of_pages, CAST(NULL AS DOUBLE) FROM feats WHERE price IS NOT NULL AND number_of_pages IS NOT NULL
  UNION ALL
  SELECT 'price,rating' AS subspace, 2 AS d, book_id, price, rating, CAST(NULL AS DOUBLE) FROM feats WHERE price IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT 'price,reviews' AS subspace, 2 AS d, book_id, price, reviews, CAST(NULL AS DOUBLE) FROM feats WHERE price IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'price,type_code' AS subspace, 2 AS d, book_id, price, type_code, CAST(NULL AS DOUBLE) FROM feats WHERE price IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,rating' AS subspace, 2 AS d, book_id, number_of_pages, rating, CAST(NULL AS DOUBLE) FROM feats WHERE number_of_pages IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,reviews' AS subspace, 2 AS d, book_id, number_of_pages, reviews, CAST(NULL AS DOUBLE) FROM feats WHERE number_of_pages IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,type_code' AS subspace, 2 AS d, book_id, number_of_pages, type_code, CAST(NULL AS DOUBLE) FROM feats WHERE number_of_pages IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'rating,reviews' AS subspace, 2 AS d, book_id, rating, reviews, CAST(NULL AS DOUBLE) FROM feats WHERE rating IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'rating,type_code' AS subspace, 2 AS d, book_id, rating, type_code, CAST(NULL AS DOUBLE) FROM feats WHERE rating IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'reviews,type_code' AS subspace, 2 AS d, book_id, reviews, type_code, CAST(NULL AS DOUBLE) FROM feats WHERE reviews IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'price,number_of_pages,rating' AS subspace, 3 AS d, book_id, price, number_of_pages, rating FROM feats WHERE price IS NOT NULL AND number_of_pages IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT 'price,number_of_pages,reviews' AS subspace, 3 AS d, book_id, price, number_of_pages, reviews FROM feats WHERE price IS NOT NULL AND number_of_pages IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'price,number_of_pages,type_code' AS subspace, 3 AS d, book_id, price, number_of_pages, type_code FROM feats WHERE price IS NOT NULL AND number_of_pages IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'price,rating,reviews' AS subspace, 3 AS d, book_id, price, rating, reviews FROM feats WHERE price IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'price,rating,type_code' AS subspace, 3 AS d, book_id, price, rating, type_code FROM feats WHERE price IS NOT NULL AND rating IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'price,reviews,type_code' AS subspace, 3 AS d, book_id, price, reviews, type_code FROM feats WHERE price IS NOT NULL AND reviews IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,rating,reviews' AS subspace, 3 AS d, book_id, number_of_pages, rating, reviews FROM feats WHERE number_of_pages IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,rating,type_code' AS subspace, 3 AS d, book_id, number_of_pages, rating, type_code FROM feats WHERE number_of_pages IS NOT NULL AND rating IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'number_of_pages,reviews,type_code' AS subspace, 3 AS d, book_id, number_of_pages, reviews, type_code FROM feats WHERE number_of_pages IS NOT NULL AND reviews IS NOT NULL AND type_code IS NOT NULL
  UNION ALL
  SELECT 'rating,reviews,type_code' AS subspace, 3 AS d, book_id, rating, reviews, type_code FROM feats WHERE rating IS NOT NULL AND reviews IS NOT NULL AND type_code IS NOT NULL
)
, pts AS (
  SELECT p.subspace, p.d, p.book_id, p.x1, p.x2, p.x3,
    CASE WHEN s.s1 = 0 THEN 0.0 ELSE (p.x1 - s.m1) / s.s1 END AS z1,
    CASE WHEN s.s2 = 0 THEN 0.0 ELSE (p.x2 - s.m2) / s.s2 END AS z2,
    coalesce(CASE WHEN s.s3 = 0 THEN 0.0 ELSE (p.x3 - s.m3) / s.s3 END, 0.0) AS z3
  FROM pts_raw p JOIN (
    SELECT subspace, avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2, avg(x3) AS m3, stddev_pop(x3) AS s3
    FROM pts_raw GROUP BY subspace) s USING (subspace)
), nb AS (
  SELECT a.subspace, a.book_id AS a, b.book_id AS b
  FROM pts a JOIN pts b ON a.subspace = b.subspace
  WHERE (a.z1 - b.z1) * (a.z1 - b.z1) + (a.z2 - b.z2) * (a.z2 - b.z2) + (a.z3 - b.z3) * (a.z3 - b.z3) <= 0.25
), core AS (
  SELECT subspace, a AS book_id FROM nb GROUP BY subspace, a HAVING count(*) >= 5
), noise AS (
  SELECT p.* FROM pts p
  WHERE NOT EXISTS (SELECT 1 FROM core c WHERE c.subspace = p.subspace AND c.book_id = p.book_id)
    AND NOT EXISTS (SELECT 1 FROM nb JOIN core c ON c.subspace = nb.subspace AND c.book_id = nb.b
                    WHERE nb.subspace = p.subspace AND nb.a = p.book_id)
)
, n AS (SELECT book_id, CAST(count(*) AS INTEGER) AS noise_subspaces FROM noise GROUP BY book_id),
i AS (SELECT l.book_id, CAST(count(*) AS INTEGER) AS iqr_features FROM long l JOIN fences f USING (feature)
      WHERE l.value < f.lower_fence OR l.value > f.upper_fence GROUP BY l.book_id)
SELECT coalesce(n.book_id, i.book_id) AS book_id, coalesce(n.noise_subspaces, 0) AS noise_subspaces, coalesce(i.iqr_features, 0) AS iqr_features
FROM n FULL JOIN i USING (book_id)
