-- The values that fail the relationship checks.
SELECT 'stage_' || kind AS model, dimension || '_id' AS column_name,
    missing_id::TEXT AS value, fact_rows AS failures
FROM orphan_fact_ids
