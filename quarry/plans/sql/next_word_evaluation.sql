WITH tokens AS (
    SELECT line_id, line_no % 5 AS fold, regexp_extract_all(lower(text), '[a-z]+') AS words
    FROM wiki_lines
), places AS (
    SELECT fold, words, unnest(range(1, len(words))) AS i FROM tokens
), pairs AS (
    SELECT fold, words[i] AS w1, words[i + 1] AS w2 FROM places WHERE i % 100 <> 0
), folds AS (
    SELECT unnest(range(5)) AS fold
), model AS (
    SELECT f.fold, w1, w2, row_number() OVER (PARTITION BY f.fold, w1 ORDER BY count(*) DESC, w2) AS place
    FROM pairs p JOIN folds f ON p.fold <> f.fold
    GROUP BY f.fold, w1, w2
), guesses AS (
    SELECT fold, w1, list(w2 ORDER BY place) AS words FROM model WHERE place <= 5 GROUP BY fold, w1
)
SELECT CAST(f.fold AS INTEGER) AS fold,
    count(p.w1) AS pairs,
    count(g.w1) AS known,
    count(*) FILTER (g.words[1] = p.w2) AS top1_hits,
    count(*) FILTER (list_contains(g.words, p.w2)) AS top5_hits
FROM folds f
LEFT JOIN pairs p ON p.fold = f.fold
LEFT JOIN guesses g ON g.fold = p.fold AND g.w1 = p.w1
GROUP BY f.fold
