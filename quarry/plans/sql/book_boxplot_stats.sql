-- Quartiles, whiskers and outlier counts of each numeric book feature.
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
SELECT f.feature, f.n, f.q1, f.median, f.q3,
  min(l.value) FILTER (WHERE l.value >= f.lower_fence) AS lower_whisker,
  max(l.value) FILTER (WHERE l.value <= f.upper_fence) AS upper_whisker,
  count(l.value) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS outliers
FROM fences f JOIN long l USING (feature) GROUP BY f.feature, f.n, f.q1, f.median, f.q3
