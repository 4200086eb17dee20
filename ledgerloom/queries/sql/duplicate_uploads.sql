SELECT source_file,
    first_value(source_file) OVER (PARTITION BY content ORDER BY last_modified, source_file) AS original_file,
    count(*) OVER (PARTITION BY content) AS copies
FROM inbox_objects
WHERE content != ''::BLOB
QUALIFY source_file != original_file
