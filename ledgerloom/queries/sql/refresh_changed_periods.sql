WITH compared AS (
    SELECT kind, txn_date, amount, o.source_file IS NOT NULL AS in_old, n.source_file IS NOT NULL AS in_new
    FROM ledger_rows o
    FULL JOIN load_ledgers n USING (kind, txn_date, category, envelope, amount)
)
SELECT mart, period_start,
    count(*) FILTER (NOT in_old) AS rows_added,
    count(*) FILTER (NOT in_new) AS rows_removed,
    (sum(amount) FILTER (in_old))::DECIMAL(22, 2) AS old_amount,
    (sum(amount) FILTER (in_new))::DECIMAL(22, 2) AS new_amount
FROM (
    SELECT *, 'expense_by_day' AS mart, txn_date AS period_start FROM compared WHERE kind = 'expense'
    UNION ALL
    SELECT *, kind || '_by_month', date_trunc('month', txn_date)::DATE FROM compared
)
GROUP BY mart, period_start
HAVING rows_added + rows_removed > 0
