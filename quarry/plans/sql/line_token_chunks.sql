-- Consecutive chunks of at most 100 alphabetic tokens per line.
WITH t AS (
  SELECT line_id, regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM wiki_lines
), c AS (
  SELECT line_id, tokens, unnest(range(0, CAST(ceil(len(tokens) / 100.0) AS BIGINT))) AS chunk_index FROM t
)
SELECT line_id, CAST(chunk_index AS INTEGER) AS chunk_index, tokens[chunk_index * 100 + 1 : chunk_index * 100 + 100] AS tokens FROM c
