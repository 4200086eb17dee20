SELECT source_file, page, min(page) OVER (PARTITION BY source_file, words) AS original_page, len(words) AS word_count
FROM (SELECT source_file, page, list((top, x0, text) ORDER BY top, x0, text) AS words FROM statement_words GROUP BY ALL)
QUALIFY page != original_page
