SELECT source_file, page, line_key, word_count,
    replace(replace(trim(regexp_replace(replace(joined, 'ĸ', 'к'), '[\t-\r \x{85}\p{Z}]+', ' ', 'g'), ' '), ' ,', ','), '- ', '-') AS line_text
FROM (
    SELECT source_file, page, line_key, count(*) AS word_count, string_agg(text, ' ' ORDER BY x0, word_seq) AS joined
    FROM word_tokens
    GROUP BY ALL
)
