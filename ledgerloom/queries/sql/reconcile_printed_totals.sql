WITH total_lines AS (
    SELECT source_file, page, line_key, max(header_top) AS header_top, arg_max(kind, header_top) AS kind
    FROM (SELECT source_file, page, line_key, min(top) AS total_top FROM word_tokens WHERE token = 'итого' GROUP BY ALL)
    JOIN table_blocks USING (source_file, page)
    WHERE header_top < total_top
    GROUP BY ALL
), total_texts AS (
    SELECT source_file, page, line_key, kind, string_agg(text, ' ' ORDER BY top, x0, word_seq) AS text
    FROM total_lines
    JOIN word_tokens USING (source_file, page, line_key)
    JOIN column_bands USING (source_file, page, header_top)
    WHERE column_name = 'amount' AND left_edge <= x0 AND x0 < right_edge
    GROUP BY ALL
), printed AS (
    SELECT source_file, kind, sum(TRY_CAST(list_filter(
        string_split(replace(regexp_replace(text, '[^0-9,.₽]', '', 'g'), ',', '.'), '₽'),
        lambda part: regexp_matches(part, '[0-9]') AND len(string_split(part, '.')) <= 2
    )[1] AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS printed_total
    FROM total_texts
    GROUP BY source_file, kind
), extracted AS (
    SELECT source_file, kind, count(seq) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS extracted_total
    FROM (SELECT DISTINCT source_file, kind FROM table_blocks WHERE kept)
    LEFT JOIN extract_transactions USING (source_file, kind)
    GROUP BY ALL
)
SELECT source_file, kind, printed_total, txn_count, extracted_total,
    (printed_total - extracted_total)::DECIMAL(22, 2) AS difference
FROM extracted
LEFT JOIN printed USING (source_file, kind)
