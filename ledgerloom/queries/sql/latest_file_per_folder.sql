SELECT folder, source_file, size_bytes, last_modified, count(*) OVER (PARTITION BY folder) AS object_count
FROM (SELECT *, if(contains(source_file, '/'), split_part(source_file, '/', 1), '') AS folder FROM statement_files)
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY last_modified DESC, source_file) = 1
