SELECT 'expense_by_day' AS mart, txn_date AS period_start, sum(amount)::DECIMAL(22, 2) AS amount
FROM stage_expense
GROUP BY txn_date
UNION ALL
SELECT kind || '_by_month', date_trunc('month', txn_date)::DATE, sum(amount)::DECIMAL(22, 2) FROM stored_facts GROUP BY ALL
