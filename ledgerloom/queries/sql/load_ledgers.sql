-- A row keeps its load time only while other files take it over; its own file's reload inserts it anew.
WITH marked AS (
    SELECT *, coalesce(lag(end_file = source_file) OVER (PARTITION BY kind, txn_date, category, envelope, amount ORDER BY turn), true) AS inserted
    FROM row_versions
)
SELECT kind, txn_date, category, envelope, amount, payee, description, source_file,
    last_value(if(inserted, valid_from, NULL) IGNORE NULLS)
        OVER (PARTITION BY kind, txn_date, category, envelope, amount ORDER BY turn) AS loaded_at
FROM marked
QUALIFY end_turn IS NULL
