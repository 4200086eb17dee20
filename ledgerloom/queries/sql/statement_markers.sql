WITH lines AS (
    SELECT source_file, page, line_key, list(token) AS tokens,
        min(word_seq) AS first_seq, first(word_seq ORDER BY x0, word_seq) AS leftmost_seq
    FROM word_tokens
    GROUP BY ALL
), classified AS (
    SELECT *, CASE
        WHEN list_has_all(tokens, ['дата', 'сумма']) THEN 'header'
        WHEN list_contains(tokens, 'расход') THEN 'expense'
        WHEN list_contains(tokens, 'доход') THEN 'income'
        WHEN list_has_any(tokens, ['перевод', 'переводы']) OR list_has_all(tokens, ['продажа', 'актива']) THEN 'skip'
    END AS marker
    FROM lines
)
SELECT w.source_file, w.page, w.word_seq, marker, top
FROM classified c
JOIN word_tokens w
    ON w.source_file = c.source_file AND w.page = c.page AND w.word_seq = if(marker = 'header', leftmost_seq, first_seq)
WHERE marker IS NOT NULL
UNION ALL
SELECT source_file, page, word_seq, 'total', top FROM word_tokens WHERE token = 'итого'
