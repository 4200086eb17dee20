WITH RECURSIVE links(here, there) AS (
    SELECT file_a, file_b FROM statement_overlap UNION ALL SELECT file_b, file_a FROM statement_overlap
), reach(source_file, relative) AS (
    SELECT source_file, source_file FROM load_requests
    UNION
    SELECT source_file, there FROM reach JOIN links ON here = relative
)
SELECT source_file, min(relative) AS family, count(*) AS family_size FROM reach GROUP BY source_file
