-- Occurrences of each raw space-separated token.
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM wiki_lines) GROUP BY word
