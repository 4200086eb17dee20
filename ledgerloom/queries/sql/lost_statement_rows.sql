WITH dates AS (
    SELECT *, x0 = min(x0) OVER (PARTITION BY source_file, page, line_key) AS is_leftmost
    FROM word_tokens
    QUALIFY regexp_full_match(text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
), placed AS (
    SELECT d.source_file, d.page, word_seq, text, x0, top, is_leftmost, max(header_top) AS header_top
    FROM dates d
    LEFT JOIN table_blocks b ON b.source_file = d.source_file AND b.page = d.page AND header_top + 6 < top
    GROUP BY ALL
)
SELECT p.source_file, p.page, word_seq, text AS date_text, CASE
    WHEN p.header_top IS NULL THEN if(is_leftmost, 'no_header', NULL)
    WHEN column_name IS DISTINCT FROM 'date' THEN NULL
    WHEN kind IS NULL THEN 'no_title'
    WHEN kind = 'skip' THEN 'skipped_section'
    WHEN top >= block_end THEN 'cut_off'
END AS reason
FROM placed p
LEFT JOIN table_blocks USING (source_file, page, header_top)
LEFT JOIN column_bands c
    ON c.source_file = p.source_file AND c.page = p.page AND c.header_top = p.header_top
    AND left_edge <= x0 AND x0 < right_edge
WHERE reason IS NOT NULL
