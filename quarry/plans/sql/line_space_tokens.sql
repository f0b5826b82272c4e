-- Raw tokens of every line, split at single spaces.
SELECT line_id, string_split(text, ' ') AS tokens FROM wiki_lines
