WITH headers AS (
    SELECT source_file, page, header_top, string_agg(column_name, ',' ORDER BY band_no) AS layout
    FROM column_bands
    GROUP BY ALL
)
SELECT layout,
    count(DISTINCT (source_file, page, header_top)) AS header_count,
    count(DISTINCT source_file) AS document_count,
    count(seq) AS txn_count,
    count(seq) FILTER (txn_date IS NULL OR amount IS NULL) AS bad_count
FROM headers
LEFT JOIN (SELECT * FROM typed_rows WHERE kind != 'skip') USING (source_file, page, header_top)
GROUP BY layout
