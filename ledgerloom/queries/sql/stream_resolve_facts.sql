SELECT * EXCLUDE (loaded_at) FROM resolved_rows
