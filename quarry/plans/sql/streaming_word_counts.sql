-- Final raw-token counts of the streamed corpus (equal to the batch count).
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM wiki_lines) GROUP BY word
