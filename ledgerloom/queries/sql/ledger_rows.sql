-- Both ledgers, with each row's month and first category.
SELECT *, date_trunc('month', txn_date)::DATE AS month_start, split_part(category, ', ', 1) AS first_category
FROM (SELECT 'expense' AS kind, * FROM raw_expense UNION ALL SELECT 'income', * FROM raw_income)
