SELECT * FROM statement_files ORDER BY last_modified DESC, source_file LIMIT 1
