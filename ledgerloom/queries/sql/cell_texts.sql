SELECT * EXCLUDE (header_top) FROM row_texts WHERE kind != 'skip'
