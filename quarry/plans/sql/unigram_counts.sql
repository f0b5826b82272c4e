-- Occurrences of each alphabetic token.
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM wiki_lines) GROUP BY word
