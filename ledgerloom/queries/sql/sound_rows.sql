-- The queued rows that have a request and break no constraint.
SELECT * REPLACE (TRY_CAST(amount AS DECIMAL(12, 2)) AS amount) FROM queued_rows WHERE NOT is_bad AND source_file IS NOT NULL
