-- The body words of blocks of every kind, each with its column and its nearest anchor.
WITH body AS (
    SELECT source_file, page, header_top, kind, word_seq, text, x0, top, line_key, column_name,
        column_name = 'date' AND regexp_full_match(text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AS is_anchor
    FROM word_tokens
    JOIN table_blocks USING (source_file, page)
    JOIN column_bands USING (source_file, page, header_top)
    WHERE header_top + 6 < top AND top < block_end AND left_edge <= x0 AND x0 < right_edge
)
SELECT w.*, a.word_seq AS anchor_seq
FROM body w
JOIN body a USING (source_file, page, header_top)
WHERE a.is_anchor AND abs(w.top - a.top) <= 20
QUALIFY row_number() OVER (PARTITION BY w.source_file, w.page, w.word_seq ORDER BY abs(w.top - a.top), a.top, a.word_seq) = 1
