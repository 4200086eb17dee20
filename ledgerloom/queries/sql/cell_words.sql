SELECT source_file, page, word_seq, text, kind, column_name, anchor_seq
FROM placed_words
WHERE kind IN ('expense', 'income')
