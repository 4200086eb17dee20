WITH label_names(token, column_name) AS (
    VALUES ('дата', 'date'), ('контрагент', 'payee'), ('контраге', 'payee'), ('категория', 'category'),
        ('описание', 'description'), ('наличность', 'envelope'), ('сумма', 'amount')
), numbered AS (
    SELECT m.source_file, m.page, m.top AS header_top, column_name, x0,
        row_number() OVER left_to_right AS band_no,
        lag(x0) OVER left_to_right AS previous_x0,
        lead(x0) OVER left_to_right AS next_x0
    FROM statement_markers m
    JOIN word_tokens w ON w.source_file = m.source_file AND w.page = m.page AND w.line_key = round_even(m.top, 0)
    JOIN label_names USING (token)
    WHERE marker = 'header'
    WINDOW left_to_right AS (PARTITION BY m.source_file, m.page, m.top ORDER BY x0, column_name)
), started AS (
    SELECT *, CASE WHEN band_no = 1 THEN 0 WHEN next_x0 IS NULL THEN (previous_x0 + x0) / 2 ELSE x0 END AS left_edge
    FROM numbered
)
SELECT source_file, page, header_top, band_no::INT AS band_no, column_name, left_edge,
    coalesce(lead(left_edge) OVER (PARTITION BY source_file, page, header_top ORDER BY band_no), 1e9) AS right_edge
FROM started
