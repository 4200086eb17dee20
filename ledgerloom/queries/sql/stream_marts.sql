SELECT 'expense_by_day' AS mart, txn_date AS period_start, sum(amount)::DECIMAL(22, 2) AS amount, count(*) AS txn_count
FROM raw_expense
GROUP BY txn_date
UNION ALL
SELECT kind || '_by_month', month_start, sum(amount)::DECIMAL(22, 2), count(*) FROM ledger_rows GROUP BY ALL
