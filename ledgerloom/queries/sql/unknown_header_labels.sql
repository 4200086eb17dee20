SELECT token,
    count(DISTINCT (w.source_file, w.page, line_key)) AS header_count,
    count(DISTINCT w.source_file) AS document_count,
    min(w.source_file) AS example_file
FROM word_tokens w
JOIN statement_markers m ON m.source_file = w.source_file AND m.page = w.page AND round_even(m.top, 0) = line_key
WHERE marker = 'header'
    AND token NOT IN ('дата', 'контрагент', 'контраге', 'категория', 'описание', 'наличность', 'сумма')
GROUP BY token
