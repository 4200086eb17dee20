WITH headers AS (
    SELECT source_file, page, top AS header_top,
        coalesce(lag(top) OVER (PARTITION BY source_file, page ORDER BY top), -1) AS previous_top
    FROM statement_markers
    WHERE marker = 'header'
), bounded AS (
    SELECT source_file, page, header_top,
        arg_max(marker, top) FILTER (marker NOT IN ('header', 'total') AND previous_top < top AND top < header_top) AS title,
        coalesce(min(top) FILTER (top > header_top), 1e9) AS block_end
    FROM headers
    JOIN statement_markers USING (source_file, page)
    GROUP BY ALL
), sectioned AS (
    SELECT *, last_value(title IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY page, header_top) AS kind
    FROM bounded
)
SELECT source_file, page, header_top, kind, block_end, coalesce(kind IN ('expense', 'income'), false) AS kept
FROM sectioned
