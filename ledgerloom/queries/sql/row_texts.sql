-- The cell texts of each anchor in a block with a section. Skipped sections are numbered apart.
WITH words AS (
    SELECT *,
        dense_rank() OVER (ORDER BY source_file, page, anchor_seq) AS row_id,
        row_number() OVER (ORDER BY top, x0, word_seq) AS place
    FROM placed_words
), joined AS (
    SELECT row_id, column_name, if(column_name = 'envelope', line_key, 0) AS piece_no,
        string_agg(text, ' ' ORDER BY place) AS text
    FROM words
    WHERE column_name != 'category'
    GROUP BY ALL
), category_words AS (
    SELECT row_id, column_name, place, rtrim(text, ',') AS bare,
        count(*) FILTER (regexp_matches(text, ',[\t-\r \x{85}\p{Z}]*$'))
            OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece_no
    FROM words
    WHERE column_name = 'category'
), pieces AS (
    SELECT row_id, column_name, piece_no,
        replace(replace(trim(regexp_replace(replace(text, 'ĸ', 'к'), '[\t-\r \x{85}\p{Z}]+', ' ', 'g'), ' '), ' ,', ','), '- ', '-') AS piece
    FROM joined
    UNION ALL
    SELECT row_id, column_name, piece_no, string_agg(nullif(
        replace(replace(trim(regexp_replace(replace(bare, 'ĸ', 'к'), '[\t-\r \x{85}\p{Z}]+', ' ', 'g'), ' '), ' ,', ','), '- ', '-'), ''
    ), ' ' ORDER BY place)
    FROM category_words
    GROUP BY ALL
), cells AS (
    SELECT row_id, column_name,
        if(column_name = 'envelope', string_agg(piece, ' → ' ORDER BY first_no), string_agg(piece, ', ' ORDER BY first_no)) AS cell
    FROM (SELECT row_id, column_name, piece, min(piece_no) AS first_no FROM pieces WHERE piece != '' GROUP BY ALL)
    GROUP BY row_id, column_name
), anchors AS (
    SELECT source_file, page, header_top, kind, if(word_seq = anchor_seq, row_id, NULL) AS own_row_id,
        row_number() OVER (PARTITION BY source_file, kind = 'skip' ORDER BY page, top, word_seq) AS seq
    FROM words
    WHERE is_anchor AND kind IS NOT NULL
)
SELECT source_file, seq, page, header_top, kind,
    max(cell) FILTER (column_name = 'date') AS date_text,
    max(cell) FILTER (column_name = 'payee') AS payee,
    max(cell) FILTER (column_name = 'category') AS category,
    max(cell) FILTER (column_name = 'description') AS description,
    max(cell) FILTER (column_name = 'envelope') AS envelope,
    max(cell) FILTER (column_name = 'amount') AS amount_text
FROM anchors
LEFT JOIN cells ON row_id = own_row_id
GROUP BY ALL
