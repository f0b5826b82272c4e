-- Lower-case alphabetic tokens of every line.
SELECT line_id, regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM wiki_lines
