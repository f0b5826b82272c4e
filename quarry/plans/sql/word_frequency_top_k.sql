-- The 100 most frequent alphabetic words.
WITH c AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM wiki_lines) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 100
